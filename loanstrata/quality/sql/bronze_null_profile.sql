-- uses: stored_loans
SELECT "column", null_count, round_even(null_count / nullif(total, 0) * 100 * 100, 0) / 100 AS null_pct
FROM (SELECT count(*) AS total, count(*) - count(COLUMNS(*)) FROM stored_loans)
UNPIVOT (null_count FOR "column" IN (COLUMNS(* EXCLUDE (total))))
WHERE null_count > 0
