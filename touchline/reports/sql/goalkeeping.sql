SELECT
    name,
    club,
    position,
    CAST(sum(saves) AS BIGINT) AS total_saves,
    CAST(sum(goals_against) AS BIGINT) AS total_goals_against,
    CAST(sum(psxg_against) AS DECIMAL(24, 2)) AS total_psxg_against,
    CAST(total_psxg_against - total_goals_against AS DECIMAL(24, 2)) AS overperformance
FROM player_stat
JOIN player USING (member_id)
JOIN club_member USING (member_id)
WHERE position = 'Goalkeeper'
GROUP BY member_id, name, club, position
HAVING sum(saves) >= 50
