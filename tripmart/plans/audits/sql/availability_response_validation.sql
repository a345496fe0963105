-- Whether each departure response can be loaded.
-- uses: parsed_lookup_responses
SELECT response_id,
    CASE WHEN records IS NULL THEN 'unreadable'
         WHEN len(records) = 0 THEN 'empty'
         WHEN len(missing) > 0 THEN 'missing_fields'
         ELSE 'ok' END AS verdict,
    len(records)::INT AS records,
    if(verdict = 'missing_fields', array_to_string(missing, ','), NULL) AS missing_fields,
    len([r FOR r IN records IF NOT list_has_all(json_keys(r), required)])::INT
        AS incomplete_records
FROM parsed_lookup_responses
