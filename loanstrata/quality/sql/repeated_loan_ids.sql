-- uses: parsed_loans
WITH cells AS (
    SELECT id, stored, unnest(map_entries(to_json(stored)::MAP(VARCHAR, VARCHAR)), recursive := true)
    FROM parsed_loans
    WHERE id <> ''
    QUALIFY count(*) OVER (PARTITION BY id) > 1
),
differing AS (
    SELECT id, list(key) AS names
    FROM (SELECT id, key FROM cells WHERE key <> 'id' GROUP BY id, key HAVING count(DISTINCT [value]) > 1)
    GROUP BY id
)
SELECT
    id,
    count(*) AS row_count,
    count(DISTINCT struct_update(stored, id := '')) AS versions,
    [name FOR name IN json_keys(to_json(first(stored))) IF list_contains(names, name)] AS differing_columns
FROM parsed_loans LEFT JOIN differing USING (id)
WHERE id <> ''
GROUP BY id, names
HAVING row_count > 1
