-- Every bronze row stripped, parsed and derived. `stored` and `stripped` keep its earlier forms.
-- uses: stored_loans
WITH stripped AS (
    SELECT
        stored,
        regexp_replace(
            COLUMNS([
                'id', 'loan_status', 'grade', 'sub_grade', 'int_rate', 'emp_length', 'home_ownership',
                'verification_status', 'purpose', 'title', 'addr_state', 'zip_code', 'revol_util',
                'earliest_cr_line', 'issue_d', 'last_pymnt_d', 'last_credit_pull_d', 'term', 'application_type'
            ]),
            '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g'
        )
    FROM stored_loans AS stored
),
matched AS (
    SELECT
        stripped,
        stored,
        regexp_extract(
            replace(COLUMNS(['int_rate', 'revol_util']), '%', ''),
            '^[\s\v\x1c-\x1f\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x1c-\x1f\x85\pZ]*$', 1
        ),
        regexp_extract(
            COLUMNS(['earliest_cr_line', 'issue_d', 'last_pymnt_d', 'last_credit_pull_d']),
            '^[A-Za-z]{3}-([1-9]\d\d\d|0[1-9]\d\d|00[1-9]\d|000[1-9])$'
        )
    FROM stripped
),
typed AS (
    SELECT
        stripped,
        stored,
        nullif(nullif(TRY_CAST(COLUMNS(['int_rate', 'revol_util']) AS FLOAT), 'inf'::FLOAT), '-inf'::FLOAT),
        try_strptime(COLUMNS(['earliest_cr_line', 'issue_d', 'last_pymnt_d', 'last_credit_pull_d']), '%b-%Y')::DATE
    FROM matched
)
SELECT
    stripped.id, stripped.loan_status, stripped.grade, stripped.sub_grade,
    stored.loan_amnt, stored.funded_amnt, stored.funded_amnt_inv, int_rate,
    stored.installment, stored.total_pymnt, stored.recoveries, stored.annual_inc,
    stripped.emp_length, stripped.home_ownership, stripped.verification_status, stripped.purpose,
    stripped.title, stored.dti, stripped.addr_state, stripped.zip_code,
    stored.delinq_2yrs, stored.fico_range_low, stored.fico_range_high, stored.open_acc,
    stored.pub_rec, stored.revol_bal, revol_util, stored.total_acc,
    earliest_cr_line, issue_d, last_pymnt_d, last_credit_pull_d, stripped.term, stripped.application_type,
    year(issue_d)::SMALLINT AS issue_year,
    quarter(issue_d)::TINYINT AS issue_quarter,
    month(issue_d)::TINYINT AS issue_month,
    TRY_CAST(round_even((issue_d - earliest_cr_line) / 30, 0) AS SMALLINT) AS credit_history_months,
    CASE
        WHEN stripped.emp_length = '< 1 year' THEN 0
        WHEN regexp_full_match(stripped.emp_length, '1 year|[2-9] years|10\+ years')
            THEN regexp_extract(stripped.emp_length, '\d+')::INTEGER
    END::TINYINT AS emp_length_num,
    TRY_CAST(regexp_extract(stripped.term, '\d+') AS SMALLINT) AS term_months,
    CASE
        WHEN stripped.loan_status IN (
            'Charged Off', 'Default', 'Does not meet the credit policy. Status:Charged Off'
        ) THEN 1
        WHEN stripped.loan_status IN ('Fully Paid', 'Does not meet the credit policy. Status:Fully Paid') THEN 0
    END::TINYINT AS is_default,
    ((stored.fico_range_low::DOUBLE + stored.fico_range_high) / 2)::FLOAT AS fico_mid,
    CASE
        WHEN fico_mid > 850 THEN NULL
        WHEN fico_mid > 719 THEN 'Excellent (720+)'
        WHEN fico_mid > 689 THEN 'Good (690–719)'
        WHEN fico_mid > 629 THEN 'Fair (630–689)'
        WHEN fico_mid > 0 THEN 'Poor (<630)'
    END AS risk_band,
    stored,
    stripped
FROM typed
