-- The landed pages once every response has arrived.
SELECT feed, pull_id, page_offset, response_id, n_records, declared_total FROM usable_pages
