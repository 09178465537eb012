SELECT name, position, market_value_euros, club, CAST(sum(goals) AS BIGINT) AS goals_as_sub
FROM player_stat
JOIN player USING (member_id)
JOIN club_member USING (member_id)
WHERE subbed_in
GROUP BY ALL
