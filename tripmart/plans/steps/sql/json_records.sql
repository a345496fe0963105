-- Every record of every row of the lookup log, its values as strings.
-- uses: parsed_lookup_responses
SELECT response_id, (generate_subscripts(records, 1) - 1)::INT AS record_pos,
    unnest([
        to_json(map(json_keys(r), json_extract_string(r, '$.*')))::VARCHAR FOR r IN records
    ]) AS record
FROM parsed_lookup_responses JOIN availability_responses USING (response_id)
