-- Each ticket response once; records is null unless it is usable.
SELECT * EXCLUDE (elements),
    CASE WHEN status_code = 200
          AND len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements)
         THEN elements END AS records
FROM (
    SELECT *,
        CASE WHEN NOT json_valid(body) THEN NULL
             WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS elements
    FROM (SELECT DISTINCT * FROM ticket_responses)
)
