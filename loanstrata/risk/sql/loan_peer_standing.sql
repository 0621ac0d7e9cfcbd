-- uses: silver_clean
SELECT
    id,
    issue_d,
    addr_state,
    sub_grade,
    CASE
        WHEN addr_state IS NOT NULL AND annual_inc IS NOT NULL
            THEN cume_dist() OVER (PARTITION BY addr_state, annual_inc IS NULL ORDER BY annual_inc)
    END AS income_percentile,
    CASE
        WHEN sub_grade IS NOT NULL
            THEN median(int_rate::DOUBLE) OVER (PARTITION BY sub_grade, issue_year, issue_quarter)
    END AS peer_int_rate,
    int_rate > peer_int_rate AS priced_above_peers
FROM silver_clean
