-- The pages that a client reads when it walks each pull one page at a time.
WITH RECURSIVE walk AS (
    SELECT feed, pull_id, page_offset, records, coalesce(declared_total, 0) AS total
    FROM usable_pages
    WHERE page_offset = 0
    UNION ALL
    SELECT page.feed, page.pull_id, page.page_offset, page.records, walk.total
    FROM walk
    JOIN usable_pages AS page
      ON page.feed = walk.feed AND page.pull_id = walk.pull_id AND page.page_offset = walk.page_offset + 25
    WHERE len(walk.records) > 0 AND page.page_offset < walk.total
)
SELECT *, bool_or(len(records) = 0 OR page_offset + 25 >= total) OVER (PARTITION BY feed, pull_id) AS is_finished
FROM walk
