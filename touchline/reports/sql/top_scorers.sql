SELECT name, position, club, CAST(sum(coalesce(goals, 0)) AS BIGINT) AS total_goals
FROM player_stat
JOIN player USING (member_id)
JOIN club_member USING (member_id)
GROUP BY ALL
