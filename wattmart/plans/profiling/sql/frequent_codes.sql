-- The most frequent values of four code columns.
SELECT dataset, column_name,
       (row_number() OVER (PARTITION BY dataset, column_name ORDER BY n DESC, cell NULLS LAST))::INT AS rank_no,
       cell AS code, n AS n_rows
FROM source_value_counts
JOIN (
    VALUES ('facility_rows', 'status', 25), ('retail_feed', 'sectorid', 15),
           ('ops_feed', 'sectorid', 20), ('ops_feed', 'fueltypeid', 20)
) AS watched (dataset, column_name, most) USING (dataset, column_name)
QUALIFY rank_no <= most
