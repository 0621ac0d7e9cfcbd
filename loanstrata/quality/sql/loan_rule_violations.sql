-- uses: typed_loans
WITH breaches AS (
    SELECT
        funded_amnt <= 0 AS funded_not_positive,
        funded_amnt > loan_amnt AS funded_above_amount,
        left(sub_grade, 1) <> grade AS grade_mismatch,
        fico_range_low > fico_range_high AS fico_reversed,
        fico_mid < 300 OR fico_mid > 850 AS fico_out_of_range,
        dti < 0 OR dti > 100 AS dti_out_of_range,
        open_acc > total_acc AS accounts_reversed,
        earliest_cr_line > issue_d AS credit_after_issue,
        last_pymnt_d < issue_d AS paid_before_issue,
        if(addr_state IS NULL, NULL, addr_state NOT IN (SELECT addr_state FROM state_regions)) AS unknown_state
    FROM typed_loans
)
SELECT rule, counts[1] AS rows_checked, counts[2] AS violations
FROM (SELECT [count(COLUMNS(*)), count(nullif(COLUMNS(*), false))] FROM breaches)
UNPIVOT (counts FOR rule IN (COLUMNS(*)))
