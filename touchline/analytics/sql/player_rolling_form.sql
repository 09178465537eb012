WITH appearances AS (
    SELECT * FROM player_stat
    WHERE match_id IS NOT NULL AND member_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, member_id ORDER BY stat_id DESC) = 1
)
SELECT
    member_id,
    match_id,
    date,
    count(*) OVER recent AS appearances,
    CAST(sum(coalesce(minutes, 0)) OVER recent AS BIGINT) AS minutes,
    CAST(sum(coalesce(goals, 0)) OVER recent AS BIGINT) AS goals,
    CAST(sum(coalesce(xg, 0)) OVER recent AS DECIMAL(24, 2)) AS xg
FROM appearances
JOIN fixture USING (match_id)
WHERE date IS NOT NULL
WINDOW recent AS (PARTITION BY member_id ORDER BY date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
