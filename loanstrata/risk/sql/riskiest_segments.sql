-- uses: settled_loans
WITH traits AS (
    SELECT loan, is_default, unnest(traits) AS trait, generate_subscripts(traits, 1) AS position
    FROM (
        SELECT
            row_number() OVER () AS loan,
            is_default,
            [
                'grade=' || grade, 'term_months=' || term_months, 'purpose=' || purpose,
                'home_ownership=' || home_ownership, 'verification_status=' || verification_status,
                'risk_band=' || risk_band, 'addr_state=' || addr_state
            ] AS traits
        FROM settled_loans
    )
),
singles AS MATERIALIZED (FROM traits WHERE trait IS NOT NULL),
pairs AS (
    SELECT loan, a.is_default, a.trait || ' & ' || b.trait AS trait, b.position
    FROM singles AS a JOIN singles AS b USING (loan)
    WHERE a.position < b.position
),
triples AS (
    SELECT loan, a.is_default, a.trait || ' & ' || b.trait AS trait, b.position
    FROM pairs AS a JOIN singles AS b USING (loan)
    WHERE a.position < b.position
),
segments AS (
    SELECT trait AS segment, count(*) AS row_count, sum(is_default)::BIGINT AS defaults
    FROM (FROM singles UNION ALL FROM pairs UNION ALL FROM triples)
    GROUP BY trait
)
SELECT
    (row_number() OVER (ORDER BY defaults / row_count DESC, row_count DESC, segment))::INTEGER AS place,
    *,
    100 * defaults / row_count AS default_pct
FROM segments
WHERE row_count >= 20 AND row_count * 500 >= (SELECT count(*) FROM settled_loans)
QUALIFY place <= 50
