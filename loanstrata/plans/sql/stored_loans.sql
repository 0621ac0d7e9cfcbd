-- The bronze rows with NaN as null.
SELECT * REPLACE (
    if(isnan(loan_amnt), NULL, loan_amnt) AS loan_amnt,
    if(isnan(funded_amnt), NULL, funded_amnt) AS funded_amnt,
    if(isnan(funded_amnt_inv), NULL, funded_amnt_inv) AS funded_amnt_inv,
    if(isnan(installment), NULL, installment) AS installment,
    if(isnan(total_pymnt), NULL, total_pymnt) AS total_pymnt,
    if(isnan(recoveries), NULL, recoveries) AS recoveries,
    if(isnan(annual_inc), NULL, annual_inc) AS annual_inc,
    if(isnan(dti), NULL, dti) AS dti,
    if(isnan(delinq_2yrs), NULL, delinq_2yrs) AS delinq_2yrs,
    if(isnan(fico_range_low), NULL, fico_range_low) AS fico_range_low,
    if(isnan(fico_range_high), NULL, fico_range_high) AS fico_range_high,
    if(isnan(open_acc), NULL, open_acc) AS open_acc,
    if(isnan(pub_rec), NULL, pub_rec) AS pub_rec,
    if(isnan(revol_bal), NULL, revol_bal) AS revol_bal,
    if(isnan(total_acc), NULL, total_acc) AS total_acc
)
FROM loans_raw
