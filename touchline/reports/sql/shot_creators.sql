SELECT name, club, position, CAST(sum(shot_creating_actions) AS BIGINT) AS total_sca
FROM player_stat
JOIN player USING (member_id)
JOIN club_member USING (member_id)
GROUP BY member_id, name, club, position
