-- uses: credit_summary, vintage_analysis, grade_performance, geo_distribution
SELECT
    'credit_summary' AS mart, issue_year::VARCHAR AS key_1, issue_month::VARCHAR AS key_2,
    total_loans AS loans, total_defaults, total_funded AS funded, default_rate, avg_int_rate, avg_loan_amnt,
    avg_dti, avg_fico_mid, avg_recovery_rate, NULL::VARCHAR AS dominant
FROM credit_summary
UNION ALL
SELECT
    'vintage_analysis', vintage_quarter, grade, cohort_size, total_defaults, total_exposure, default_rate,
    avg_int_rate, avg_loan_amnt, NULL, NULL, NULL, NULL
FROM vintage_analysis
UNION ALL
SELECT
    'grade_performance', grade, sub_grade, loan_count, total_defaults, total_exposure, default_rate,
    avg_int_rate, avg_loan_amnt, avg_dti, avg_fico_mid, NULL, risk_band_dominant
FROM grade_performance
UNION ALL
SELECT
    'geo_distribution', addr_state, '', loan_count, total_defaults, total_funded, default_rate,
    avg_int_rate, avg_loan_amnt, NULL, NULL, NULL, dominant_purpose
FROM geo_distribution
