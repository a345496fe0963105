-- The days allowed for each reply.
SELECT hook_id, received_date, reply_by_date,
    date_diff('day', received_date, reply_by_date)::INT AS prazo_de_disputa
FROM dispute_hooks
