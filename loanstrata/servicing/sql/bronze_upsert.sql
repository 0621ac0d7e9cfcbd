-- uses: parsed_loans, sent_messages
SELECT stored.* FROM parsed_loans ANTI JOIN sent_messages ON parsed_loans.id = loan
UNION ALL
SELECT * EXCLUDE (update_id, reported_at, published_at, loan, status, is_default, reported_utc, published_utc)
FROM sent_messages
WHERE loan IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY loan ORDER BY reported_at DESC, update_id DESC) = 1
