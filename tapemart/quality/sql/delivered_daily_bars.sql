-- The final bar of each symbol and day among those that the price files bring.
WITH daily_market AS (SELECT * FROM ingest_price_files) SELECT * FROM $daily_bars
