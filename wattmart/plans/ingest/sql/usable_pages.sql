-- The first usable response for each page.
SELECT *, len(records) AS n_records
FROM answered_responses
WHERE attempt <= 6
QUALIFY response_id = min(response_id) OVER (PARTITION BY feed, pull_id, page_offset)
