-- The notifications whose amount is missing or a finite number.
SELECT *, TRY_CAST(amount_disputed AS DOUBLE) AS valor_do_cbk
FROM dispute_hooks
WHERE amount_disputed IS NULL OR (
    regexp_full_match(amount_disputed, ' *[+-]?(\d+[.]?\d*|[.]\d+)([eE][+-]?\d+)? *')
    AND isfinite(TRY_CAST(amount_disputed AS DOUBLE))
)
