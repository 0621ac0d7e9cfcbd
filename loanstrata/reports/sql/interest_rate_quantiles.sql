-- uses: silver_clean
SELECT
    issue_year,
    grade,
    count(*) AS row_count,
    quantile_cont(int_rate::DOUBLE, 0.1) AS p10,
    quantile_cont(int_rate::DOUBLE, 0.25) AS p25,
    quantile_cont(int_rate::DOUBLE, 0.5) AS p50,
    quantile_cont(int_rate::DOUBLE, 0.75) AS p75,
    quantile_cont(int_rate::DOUBLE, 0.9) AS p90,
    sum(int_rate::DOUBLE * funded_amnt) FILTER (funded_amnt > 0) / sum(funded_amnt) FILTER (funded_amnt > 0)
        AS weighted_int_rate
FROM silver_clean
WHERE grade IS NOT NULL AND int_rate IS NOT NULL
GROUP BY issue_year, grade
