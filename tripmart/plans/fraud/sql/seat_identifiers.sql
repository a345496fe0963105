-- The cards, e-mail addresses and phones in each order's and account's rows.
SELECT DISTINCT *
FROM (
    SELECT ord_id, cus_id, unnest(['card', 'email', 'phone']) AS identifier_type,
        unnest([
            hex(pay_bin) || ' ' || hex(pay_last_4) || ' ' || pay_holder_birthdate,
            lower(trim(cus_email, ' ')),
            trim(pay_holder_phone, ' ')
        ]) AS identifier
    FROM tickets_all
)
WHERE identifier <> ''
