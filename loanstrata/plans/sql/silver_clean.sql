-- uses: typed_loans, fill_values
SELECT * EXCLUDE (fill) REPLACE (
    coalesce(funded_amnt, fill['funded_amnt']::FLOAT) AS funded_amnt,
    coalesce(funded_amnt_inv, fill['funded_amnt_inv']::FLOAT) AS funded_amnt_inv,
    coalesce(int_rate, fill['int_rate']::FLOAT) AS int_rate,
    coalesce(installment, fill['installment']::FLOAT) AS installment,
    coalesce(total_pymnt, fill['total_pymnt']::FLOAT) AS total_pymnt,
    coalesce(recoveries, fill['recoveries']::FLOAT) AS recoveries,
    coalesce(annual_inc, fill['annual_inc']::FLOAT) AS annual_inc,
    coalesce(dti, fill['dti']::FLOAT) AS dti,
    coalesce(delinq_2yrs, fill['delinq_2yrs']::FLOAT) AS delinq_2yrs,
    coalesce(fico_range_low, fill['fico_range_low']::FLOAT) AS fico_range_low,
    coalesce(fico_range_high, fill['fico_range_high']::FLOAT) AS fico_range_high,
    coalesce(open_acc, fill['open_acc']::FLOAT) AS open_acc,
    coalesce(pub_rec, fill['pub_rec']::FLOAT) AS pub_rec,
    coalesce(revol_bal, fill['revol_bal']::FLOAT) AS revol_bal,
    coalesce(revol_util, fill['revol_util']::FLOAT) AS revol_util,
    coalesce(total_acc, fill['total_acc']::FLOAT) AS total_acc,
    coalesce(credit_history_months, fill['credit_history_months']::SMALLINT) AS credit_history_months,
    coalesce(emp_length_num, fill['emp_length_num']::TINYINT) AS emp_length_num,
    coalesce(term_months, fill['term_months']::SMALLINT) AS term_months,
    coalesce(fico_mid, fill['fico_mid']::FLOAT) AS fico_mid,
    coalesce(is_default, fill['is_default']::TINYINT) AS is_default
)
FROM (SELECT *, (FROM fill_values) AS fill FROM typed_loans)
