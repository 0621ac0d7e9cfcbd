-- uses: parsed_loans, sent_messages
WITH views AS (
    SELECT cutoff::DATE AS cutoff, unnest(['known', 'actual']) AS basis
    FROM generate_series(DATE '2019-02-01', DATE '2020-01-01', INTERVAL 1 MONTH) AS cutoffs (cutoff)
),
latest AS (
    SELECT cutoff, basis, loan, is_default, funded_amnt, true AS present
    FROM views JOIN sent_messages ON if(basis = 'known', published_utc, reported_utc) < cutoff
    WHERE loan IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cutoff, basis, loan ORDER BY reported_at DESC, update_id DESC) = 1
),
opening AS (
    SELECT unnest((SELECT list(views) FROM views), recursive := true), id AS loan, is_default, funded_amnt, true
    FROM parsed_loans
),
books AS (FROM latest UNION ALL FROM opening ANTI JOIN latest USING (cutoff, basis, loan))
SELECT
    cutoff,
    basis,
    count(present) AS row_count,
    count(present) FILTER (is_default = 1) AS defaulted_rows,
    count(present) FILTER (is_default = 0) AS paid_rows,
    count(present) FILTER (is_default IS NULL) AS other_rows,
    coalesce(sum(funded_amnt) FILTER (is_default = 1), 0) AS defaulted_funded
FROM views LEFT JOIN books USING (cutoff, basis)
GROUP BY cutoff, basis
