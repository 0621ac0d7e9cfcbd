-- uses: settled_loans
SELECT
    CASE grouping(region, addr_state) WHEN 0 THEN 'state' WHEN 1 THEN 'region' ELSE 'all' END AS level,
    region AS region_name,
    addr_state,
    count(id) AS total_loans,
    coalesce(sum(funded_amnt), 0) AS total_funded,
    count(*) FILTER (is_default = 1) AS total_defaults,
    round_even(total_defaults / nullif(total_loans, 0) * 100 * 100, 0) / 100 AS default_rate
FROM (
    SELECT *, coalesce(region_name, 'Unassigned') AS region
    FROM settled_loans LEFT JOIN state_regions USING (addr_state)
)
GROUP BY ROLLUP (region, addr_state)
