-- uses: parsed_loans, sent_messages
SELECT
    loan AS id,
    first(update_id ORDER BY reported_at, update_id) FILTER (is_default = 1) AS update_id,
    min(reported_utc) FILTER (is_default = 1) AS defaulted_at,
    last(is_default IS DISTINCT FROM 1 ORDER BY reported_at, update_id) AS withdrawn
FROM sent_messages
ANTI JOIN (SELECT id AS loan FROM parsed_loans WHERE is_default = 1) USING (loan)
WHERE loan IS NOT NULL
GROUP BY loan
HAVING bool_or(is_default = 1)
