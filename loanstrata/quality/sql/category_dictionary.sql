-- uses: silver_clean
SELECT "column", value, (row_number() OVER (PARTITION BY "column" ORDER BY value) - 1)::INTEGER AS code
FROM silver_clean UNPIVOT (
    value FOR "column"
    IN (grade, sub_grade, home_ownership, verification_status, purpose, loan_status, application_type)
)
GROUP BY "column", value
