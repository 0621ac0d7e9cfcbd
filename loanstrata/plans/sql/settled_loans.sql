-- The silver loans that have ended.
-- uses: silver_clean
SELECT * FROM silver_clean WHERE is_default IS NOT NULL
