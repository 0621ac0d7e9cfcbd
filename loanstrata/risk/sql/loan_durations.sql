-- For how many months each loan was observed.
-- uses: silver_clean
SELECT
    grade,
    term_months,
    is_default,
    funded_amnt,
    CASE is_default
        WHEN 1 THEN greatest(date_diff('month', issue_d, last_pymnt_d), 0) + 1
        WHEN 0 THEN greatest(date_diff('month', issue_d, last_pymnt_d), 0)
        ELSE greatest(date_diff('month', issue_d, DATE '2018-12-01'), 0)
    END::INTEGER AS duration
FROM silver_clean
