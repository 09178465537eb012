WITH entries AS (
    SELECT club, match_id, 'score' AS origin, goals_scored AS goals, NULL AS xg FROM club_stat
    UNION ALL
    SELECT club, match_id, 'player', NULL, xg FROM player_stat JOIN club_member USING (member_id)
),
comparable AS (
    SELECT club, sum(goals) AS goals, sum(xg) AS xg
    FROM entries
    WHERE club IS NOT NULL AND match_id IS NOT NULL
    GROUP BY club, match_id
    HAVING count(DISTINCT origin) = 2
)
SELECT
    club,
    CAST(sum(xg) AS DECIMAL(24, 2)) AS total_xg,
    CAST(sum(goals) AS BIGINT) AS total_goals,
    CAST(total_xg - total_goals AS DECIMAL(24, 2)) AS xg_minus_goals
FROM comparable
GROUP BY club
ORDER BY xg_minus_goals DESC NULLS LAST, club
LIMIT 1
