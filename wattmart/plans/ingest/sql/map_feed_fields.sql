-- Every field name that the service sent, with the raw column that it feeds.
WITH fields AS (
    SELECT feed, unnest(list_distinct(json_keys(record))) AS source_field
    FROM (SELECT feed, unnest(records) AS record FROM answered_responses WHERE feed IN ('retail', 'operations'))
), counted AS (
    SELECT feed, source_field, count(*) AS n_records, translate(@strip(source_field), '- ', '__') AS joined
    FROM fields
    GROUP BY feed, source_field
), names AS (
    SELECT * EXCLUDE (joined),
           lower(regexp_replace(array_to_string(list_transform(generate_series(1, length(joined)), lambda i:
               CASE WHEN i > 1 AND regexp_matches(substring(joined, i - 1, 3), '(?s)^([a-z0-9][A-Z]|.[A-Z][a-z])')
                    THEN '_' ELSE '' END || joined[i]
           ), ''), '_+', '_', 'g')) AS normalized
    FROM counted
), targets AS (
    SELECT 'retail' AS feed, replace(column_name, 'customers_units', 'customerunits') AS target
    FROM (DESCRIBE retail_feed)
    WHERE column_type = 'VARCHAR' OR column_name = 'area_id'
    UNION ALL
    SELECT 'operations', column_name FROM (DESCRIBE ops_feed) WHERE column_type = 'VARCHAR' OR column_name = 'area_id'
)
SELECT names.*,
       coalesce(same.target, squeezed.target,
                CASE WHEN normalized = 'areaid' THEN 'area_id'
                     WHEN normalized = 'customers_units' AND names.feed = 'retail' THEN 'customerunits' END)
           AS target_column
FROM names
LEFT JOIN targets AS same ON same.feed = names.feed AND same.target = normalized
LEFT JOIN targets AS squeezed ON squeezed.feed = names.feed AND squeezed.target = replace(normalized, '_', '')
