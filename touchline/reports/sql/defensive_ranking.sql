SELECT
    name,
    club,
    position,
    CAST(
        sum(tackles + interceptions + blocks + clearances + shots_blocked + passes_blocked + aeriel_duels_won)
        AS BIGINT
    ) AS defensive_score
FROM player_stat
JOIN player USING (member_id)
JOIN club_member USING (member_id)
WHERE position IN ('Defender', 'Midfielder')
GROUP BY member_id, name, club, position
