-- uses: settled_loans
SELECT
    decile,
    count(*) AS row_count,
    min(annual_inc)::DOUBLE AS min_income,
    max(annual_inc)::DOUBLE AS max_income,
    100 * avg(is_default) AS default_pct,
    100 * sum(sum(is_default)) OVER (ORDER BY decile) / nullif(sum(sum(is_default)) OVER (), 0) AS captured_pct
FROM (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY annual_inc) - 1) // count(*) OVER ())::INTEGER AS decile
    FROM settled_loans
    WHERE annual_inc IS NOT NULL
)
GROUP BY decile
