SELECT
    club_member.name,
    position,
    club_member.club,
    founding_year,
    CAST(sum(goals) AS BIGINT) AS total_goals,
    CAST(sum(xg) AS DECIMAL(24, 2)) AS total_xg,
    CAST(total_goals - total_xg AS DECIMAL(24, 2)) AS overperformance
FROM player_stat
JOIN player USING (member_id)
JOIN club_member USING (member_id)
JOIN club ON club.name = club_member.club
GROUP BY club_member.name, position, club_member.club, founding_year
HAVING sum(xg) >= 5
