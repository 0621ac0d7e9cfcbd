-- uses: typed_loans
WITH numbers AS (
    SELECT COLUMNS([
        'loan_amnt', 'funded_amnt', 'funded_amnt_inv', 'int_rate', 'installment', 'total_pymnt', 'recoveries',
        'annual_inc', 'dti', 'delinq_2yrs', 'fico_range_low', 'fico_range_high', 'open_acc', 'pub_rec',
        'revol_bal', 'revol_util', 'total_acc', 'issue_year', 'issue_quarter', 'issue_month',
        'credit_history_months', 'emp_length_num', 'term_months', 'is_default', 'fico_mid'
    ])::DOUBLE
    FROM typed_loans
),
figures AS (
    SELECT {'nulls': count(*) - count(COLUMNS(*)), 'total': count(*), 'middle': median(COLUMNS(*))}
    FROM numbers
)
SELECT
    name AS "column",
    gap.nulls AS null_count,
    gap.nulls > 0 AND gap.nulls * 20 <= gap.total AS imputed,
    CASE
        WHEN NOT imputed THEN NULL
        WHEN name IN ('credit_history_months', 'emp_length_num', 'term_months', 'is_default')
            THEN round_even(gap.middle, 0)
        ELSE gap.middle::FLOAT::DOUBLE
    END AS fill_value
FROM figures UNPIVOT (gap FOR name IN (COLUMNS(*)))
