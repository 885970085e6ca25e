-- The price landing table after every file has been loaded.
SELECT * FROM daily_market UNION ALL SELECT * EXCLUDE (file_name, batch_no) FROM ingest_price_files
