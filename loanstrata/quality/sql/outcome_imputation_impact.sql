-- uses: typed_loans
WITH years AS (
    SELECT
        issue_year,
        count(*) AS row_count,
        count(*) - count(is_default) AS active_rows,
        CASE
            WHEN active_rows > 0 AND active_rows * 20 <= row_count THEN round_even(median(is_default::DOUBLE), 0)
        END::TINYINT AS filled_with
    FROM typed_loans
    GROUP BY issue_year
)
SELECT
    years.*,
    100 * avg(is_default) AS default_pct_excluded,
    100 * avg(coalesce(is_default, filled_with)) AS default_pct_filled
FROM years JOIN typed_loans USING (issue_year)
GROUP BY ALL
