-- uses: silver_clean
SELECT
    bin_start::INTEGER AS bin_start,
    count(funded_amnt) FILTER (is_default = 0) AS paid_rows,
    count(funded_amnt) FILTER (is_default = 1) AS defaulted_rows,
    count(funded_amnt) FILTER (is_default IS NULL) AS active_rows,
    coalesce(sum(funded_amnt), 0) AS funded,
    100 * sum(count(funded_amnt)) OVER (ORDER BY bin_start) / nullif(sum(count(funded_amnt)) OVER (), 0)
        AS cumulative_pct
FROM generate_series(0, 40000, 2500) AS bins (bin_start)
LEFT JOIN silver_clean
    ON (funded_amnt >= bin_start OR bin_start = 0) AND (funded_amnt < bin_start + 2500 OR bin_start = 40000)
GROUP BY bins.bin_start
