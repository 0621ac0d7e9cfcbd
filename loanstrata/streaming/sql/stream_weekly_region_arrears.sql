-- uses: sent_messages
SELECT
    date_trunc('week', reported_utc)::DATE AS week_start,
    coalesce(state_regions.region_name, 'Unassigned') AS region_name,
    count(*) AS messages,
    count(*) FILTER (status = 'In Grace Period' OR status LIKE 'Late%') AS late_messages,
    count(*) FILTER (is_default = 1) AS defaulted_messages,
    count(DISTINCT loan) FILTER (status = 'In Grace Period' OR status LIKE 'Late%') AS late_loans
FROM sent_messages
LEFT JOIN state_regions ON state_regions.addr_state = regexp_replace(
    sent_messages.addr_state, '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g'
)
GROUP BY ALL
