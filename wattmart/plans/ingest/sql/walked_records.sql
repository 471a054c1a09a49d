-- The records of the pulls that were read to their end.
SELECT feed, pull_id, page_offset,
       CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS record_pos,
       unnest(records) AS record
FROM walked_pages
WHERE is_finished
