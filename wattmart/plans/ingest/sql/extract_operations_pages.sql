-- The main fields of the generation records of the pulls in which every required field occurs.
SELECT pull_id, page_offset, record_pos,
       record ->> 'period' AS period,
       record ->> 'areaid' AS areaid,
       record ->> 'location' AS location,
       record ->> 'sectorid' AS sectorid,
       record ->> 'fueltypeid' AS fueltypeid,
       record ->> 'generation' AS generation,
       record ->> 'cost' AS cost,
       record ->> 'consumption-for-eg-btu' AS consumption_for_eg_btu,
       record ->> 'total-consumption-btu' AS total_consumption_btu
FROM walked_records
WHERE feed = 'operations'
QUALIFY list_has_all(
    flatten(list(DISTINCT json_keys(record)) OVER (PARTITION BY pull_id)),
    ['period', 'location', 'sectorid', 'fueltypeid', 'generation', 'cost']
)
