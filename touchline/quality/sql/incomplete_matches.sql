WITH scores AS (
    SELECT * FROM club_stat
    WHERE club IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, club ORDER BY club_stat_id DESC) = 1
),
matches AS (
    SELECT
        match_id,
        (SELECT count(goals_scored) FROM scores AS s WHERE s.match_id = m.match_id) < 2 AS lacks_score,
        NOT EXISTS (SELECT * FROM player_stat AS p WHERE p.match_id = m.match_id) AS lacks_players,
        (
            EXISTS (SELECT * FROM player_stat AS p WHERE p.match_id = m.match_id AND goals > 0)
            OR (SELECT coalesce(sum(goals_scored), 0) FROM scores WHERE match_id = m.match_id AND goals_scored > 0)
                > (SELECT coalesce(sum(own_goals), 0) FROM player_stat WHERE match_id = m.match_id AND own_goals > 0)
        ) AND NOT EXISTS (SELECT * FROM goal AS g WHERE g.match_id = m.match_id) AS lacks_goals
    FROM (SELECT match_id FROM scores UNION SELECT match_id FROM goal UNION SELECT match_id FROM player_stat) AS m
    WHERE match_id IS NOT NULL
)
SELECT * FROM matches WHERE lacks_score OR lacks_players OR lacks_goals
