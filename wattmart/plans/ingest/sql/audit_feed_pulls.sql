-- Each pull's records against its declared total.
WITH pulls AS (
    SELECT feed, pull_id, count(*) AS responses FROM feed_pages GROUP BY ALL
), walked AS (
    SELECT feed, pull_id, total, is_finished, count(*) AS n_pages, CAST(sum(len(records)) AS BIGINT) AS n_records
    FROM walked_pages
    GROUP BY ALL
)
SELECT feed, pull_id, responses, total AS declared_total,
       coalesce(n_pages, 0) AS pages_read,
       coalesce(n_records, 0) AS records_read,
       CASE WHEN is_finished IS NOT TRUE THEN 'failed'
            WHEN n_records = total THEN 'complete'
            WHEN n_records < total THEN 'short'
            ELSE 'over' END AS outcome
FROM pulls LEFT JOIN walked USING (feed, pull_id)
