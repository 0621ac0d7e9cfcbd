-- uses: silver_clean
SELECT
    addr_state,
    (rank() OVER (PARTITION BY addr_state ORDER BY loss DESC))::INTEGER AS place,
    id,
    issue_d,
    sub_grade,
    loss,
    100 * loss / sum(loss) OVER (PARTITION BY addr_state) AS loss_share_pct
FROM (SELECT *, funded_amnt::DOUBLE - total_pymnt AS loss FROM silver_clean)
WHERE is_default = 1 AND addr_state IS NOT NULL AND loss > 0
QUALIFY place <= 10
