WITH flips AS (
    SELECT *
    FROM (SELECT name, changed_at, added FROM decisions UNION ALL SELECT name, NULL, true FROM listed)
    QUALIFY added <> lag(added, 1, false) OVER (PARTITION BY name ORDER BY changed_at NULLS FIRST)
)
SELECT name AS black_name, ((row_number() OVER in_order + 1) // 2)::INTEGER AS period_no,
    changed_at AS listed_from, lead(changed_at) OVER in_order AS listed_until
FROM flips
WINDOW in_order AS (PARTITION BY name ORDER BY changed_at NULLS FIRST)
QUALIFY added
