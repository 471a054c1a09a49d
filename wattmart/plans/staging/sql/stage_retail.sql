-- The stored retail rows with the feed's winners upserted.
SELECT * EXCLUDE (record_no) FROM retail_winners
UNION ALL BY NAME
SELECT * FROM stored_retail ANTI JOIN retail_winners USING (area_id, month_date, sector_code)
