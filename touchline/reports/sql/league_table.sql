WITH games AS (
    SELECT us.club AS club_name, us.goals_scored - them.goals_scored AS margin
    FROM club_stat AS us
    JOIN club_stat AS them USING (match_id)
    WHERE us.club <> them.club AND us.club IN (SELECT name FROM club)
)
SELECT
    club_name,
    count(*) AS games_played,
    count(*) FILTER (WHERE margin > 0) AS wins,
    count(*) FILTER (WHERE margin = 0) AS draws,
    count(*) FILTER (WHERE margin < 0) AS losses,
    3 * wins + draws AS points,
    CAST(sum(margin) AS BIGINT) AS goal_difference
FROM games
GROUP BY club_name
