-- uses: silver_clean
WITH aged AS (
    SELECT
        issue_year || '-Q' || issue_quarter AS vintage_quarter,
        make_date(issue_year, issue_quarter * 3, 1) AS last_month,
        funded_amnt,
        CASE
            WHEN is_default = 1 THEN 1 + if(last_pymnt_d >= issue_d, date_diff('month', issue_d, last_pymnt_d), 0)
        END AS default_age,
        unnest(generate_series(1, 60))::INTEGER AS age_months
    FROM silver_clean
)
SELECT
    vintage_quarter,
    age_months,
    count(*) AS cohort_rows,
    count(*) FILTER (default_age <= age_months) AS defaults,
    coalesce(sum(funded_amnt) FILTER (default_age <= age_months), 0) AS defaulted_funded,
    100 * defaults / cohort_rows AS default_pct
FROM aged
WHERE last_month + to_months(age_months) <= DATE '2018-12-01'
GROUP BY vintage_quarter, age_months
