-- The retail records of the pulls in which every required field occurs.
SELECT *
FROM walked_records
WHERE feed = 'retail'
QUALIFY list_has_all(
    flatten(list(DISTINCT json_keys(record)) OVER (PARTITION BY pull_id)),
    ['period', 'stateid', 'sectorid', 'customers', 'price', 'revenue', 'sales']
)
