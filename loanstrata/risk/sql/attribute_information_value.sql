-- uses: settled_loans
WITH attributes AS (
    SELECT
        is_default, grade, term_months::VARCHAR AS term_months, purpose, home_ownership, verification_status,
        emp_length_num::VARCHAR AS emp_length_num, risk_band, addr_state
    FROM settled_loans
),
shares AS (
    SELECT
        attribute,
        value,
        count(*) FILTER (is_default = 0) AS paid_rows,
        count(*) FILTER (is_default = 1) AS defaulted_rows,
        (paid_rows + 0.5) / sum(paid_rows + 0.5) OVER (PARTITION BY attribute) AS g,
        (defaulted_rows + 0.5) / sum(defaulted_rows + 0.5) OVER (PARTITION BY attribute) AS b
    FROM attributes UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (is_default))))
    GROUP BY attribute, value
)
SELECT
    * EXCLUDE (g, b),
    ln(g / b) AS weight_of_evidence,
    sum((g - b) * ln(g / b)) OVER (PARTITION BY attribute) AS information_value
FROM shares
