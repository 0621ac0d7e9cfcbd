-- Every record after a header, read by that header's names.
-- uses: export_records
WITH wanted AS (
    SELECT
        record.* EXCLUDE (fields),
        header.fields AS names,
        [
            CASE
                WHEN field NOT IN (
                    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA',
                    '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
                ) THEN field
            END
            FOR field IN record.fields
        ] AS texts,
        [
            TRY_CAST(regexp_extract(field, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS FLOAT)
            FOR field IN record.fields
        ] AS numbers
    FROM export_records AS record
    JOIN export_records AS header ON header.file_id = record.file_id AND header.from_start = 1
    WHERE record.from_start > 1
)
SELECT
    file_id,
    line_no,
    from_end > 2 AS is_loan,
    texts[list_position(names, 'id')] AS id,
    texts[list_position(names, 'loan_status')] AS loan_status,
    texts[list_position(names, 'grade')] AS grade,
    texts[list_position(names, 'sub_grade')] AS sub_grade,
    numbers[list_position(names, 'loan_amnt')] AS loan_amnt,
    numbers[list_position(names, 'funded_amnt')] AS funded_amnt,
    numbers[list_position(names, 'funded_amnt_inv')] AS funded_amnt_inv,
    texts[list_position(names, 'int_rate')] AS int_rate,
    numbers[list_position(names, 'installment')] AS installment,
    numbers[list_position(names, 'total_pymnt')] AS total_pymnt,
    numbers[list_position(names, 'recoveries')] AS recoveries,
    numbers[list_position(names, 'annual_inc')] AS annual_inc,
    texts[list_position(names, 'emp_length')] AS emp_length,
    texts[list_position(names, 'home_ownership')] AS home_ownership,
    texts[list_position(names, 'verification_status')] AS verification_status,
    texts[list_position(names, 'purpose')] AS purpose,
    texts[list_position(names, 'title')] AS title,
    numbers[list_position(names, 'dti')] AS dti,
    texts[list_position(names, 'addr_state')] AS addr_state,
    texts[list_position(names, 'zip_code')] AS zip_code,
    numbers[list_position(names, 'delinq_2yrs')] AS delinq_2yrs,
    numbers[list_position(names, 'fico_range_low')] AS fico_range_low,
    numbers[list_position(names, 'fico_range_high')] AS fico_range_high,
    numbers[list_position(names, 'open_acc')] AS open_acc,
    numbers[list_position(names, 'pub_rec')] AS pub_rec,
    numbers[list_position(names, 'revol_bal')] AS revol_bal,
    texts[list_position(names, 'revol_util')] AS revol_util,
    numbers[list_position(names, 'total_acc')] AS total_acc,
    texts[list_position(names, 'earliest_cr_line')] AS earliest_cr_line,
    texts[list_position(names, 'issue_d')] AS issue_d,
    texts[list_position(names, 'last_pymnt_d')] AS last_pymnt_d,
    texts[list_position(names, 'last_credit_pull_d')] AS last_credit_pull_d,
    texts[list_position(names, 'term')] AS term,
    texts[list_position(names, 'application_type')] AS application_type
FROM wanted
