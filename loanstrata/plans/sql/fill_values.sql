-- One row with the fill value of each column, null where it is not filled.
-- uses: imputation_report
SELECT map(list("column"), list(fill_value)) AS fill FROM imputation_report
