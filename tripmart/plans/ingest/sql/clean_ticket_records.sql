-- The ticket records with agency and clerk ids as integers.
-- uses: raw_ticket_records
SELECT * REPLACE (
    CASE WHEN agenciaid IS NULL OR regexp_matches(agenciaid, 'inf|nan|NaN') THEN 0
         WHEN regexp_full_match(agenciaid, ' *[+-]?(\d+[.]?\d*|[.]\d+)([eE][+-]?\d+)? *')
         THEN TRY_CAST(trunc(TRY_CAST(agenciaid AS DOUBLE)) AS BIGINT) END AS agenciaid,
    CASE WHEN usuarioid IS NULL OR regexp_matches(usuarioid, 'inf|nan|NaN') THEN 0
         WHEN regexp_full_match(usuarioid, ' *[+-]?(\d+[.]?\d*|[.]\d+)([eE][+-]?\d+)? *')
         THEN TRY_CAST(trunc(TRY_CAST(usuarioid AS DOUBLE)) AS BIGINT) END AS usuarioid
)
FROM raw_ticket_records
