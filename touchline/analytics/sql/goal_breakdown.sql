WITH distinct_goals AS (
    SELECT * FROM goal
    QUALIFY row_number() OVER (PARTITION BY match_id, club, scorer_id, minute, half ORDER BY goal_id DESC) = 1
)
SELECT
    CAST(grouping(method, body_part, half) AS INTEGER) AS level,
    method,
    body_part,
    half,
    count(*) AS goals,
    count(*) FILTER (WHERE yards_out > 18) AS long_range_goals,
    CAST(sum(xg) AS DECIMAL(24, 2)) AS total_xg
FROM distinct_goals
GROUP BY CUBE (method, body_part, half)
HAVING count(*) > 0
