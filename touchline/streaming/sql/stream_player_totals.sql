WITH appearances AS (
    SELECT * FROM player_stat
    WHERE match_id IS NOT NULL AND member_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, member_id ORDER BY stat_id DESC) = 1
)
SELECT
    member_id,
    name,
    position,
    count(*) AS appearances,
    CAST(sum(coalesce(minutes, 0)) AS BIGINT) AS minutes,
    CAST(sum(coalesce(goals, 0)) AS BIGINT) AS goals,
    CAST(sum(coalesce(assists, 0)) AS BIGINT) AS assists,
    CAST(sum(coalesce(xg, 0)) AS DECIMAL(24, 2)) AS xg
FROM appearances
JOIN club_member USING (member_id)
JOIN player USING (member_id)
GROUP BY member_id, name, position
