-- Responses with status 200 whose body is a JSON object, with their records and total.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM feed_pages WHERE http_status = 200
)
SELECT feed, pull_id, page_offset, response_id, attempt,
       CASE WHEN json_type(doc, '$.response.data') = 'ARRAY' THEN json_extract(doc, '$.response.data[*]') ELSE [] END
           AS records,
       TRY_CAST(regexp_extract(json_extract_string(doc, '$.response.total'), '^[0-9]+$') AS BIGINT) AS declared_total
FROM parsed
WHERE json_type(doc) = 'OBJECT'
