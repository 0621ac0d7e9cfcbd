-- uses: sent_messages
SELECT
    * EXCLUDE (loan, status, is_default, reported_utc, published_utc)
        REPLACE (reported_utc AS reported_at, published_utc AS published_at),
    reported_utc::DATE AS report_date
FROM sent_messages
