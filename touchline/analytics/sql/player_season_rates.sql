WITH appearances AS (
    SELECT * FROM player_stat
    WHERE match_id IS NOT NULL AND member_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, member_id ORDER BY stat_id DESC) = 1
),
totals AS (
    SELECT
        CAST(year(date) - CAST(month(date) < 7 AS INTEGER) AS INTEGER) AS season,
        member_id,
        position,
        CAST(sum(minutes) AS BIGINT) AS played,
        sum(coalesce(goals, 0)) AS goals,
        sum(coalesce(assists, 0)) AS assists,
        CAST(100 * sum(coalesce(xg, 0)) AS BIGINT) AS xg_hundredths,
        CAST(100 * sum(coalesce(xa, 0)) AS BIGINT) AS xa_hundredths
    FROM appearances
    JOIN fixture USING (match_id)
    JOIN player USING (member_id)
    WHERE minutes > 0 AND date IS NOT NULL
    GROUP BY ALL
)
SELECT
    season,
    member_id,
    position,
    played AS minutes,
    90 * goals / played AS goals_per90,
    90 * assists / played AS assists_per90,
    0.9 * (xg_hundredths / played) AS xg_per90,
    0.9 * (xa_hundredths / played) AS xa_per90,
    cume_dist() OVER (PARTITION BY season, position ORDER BY xg_hundredths / played) AS xg_percentile
FROM totals
WHERE played >= 450
