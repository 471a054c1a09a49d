-- The staged retail table with the number of each row's winning record.
SELECT staged.*, record_no
FROM stage_retail AS staged LEFT JOIN retail_winners USING (area_id, month_date, sector_code)
