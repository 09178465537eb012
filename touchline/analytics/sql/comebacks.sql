WITH scores AS (
    SELECT * FROM club_stat
    QUALIFY row_number() OVER (PARTITION BY match_id, club ORDER BY club_stat_id DESC) = 1
),
games AS (
    SELECT
        match_id,
        date,
        CAST(year(date) - CAST(month(date) < 7 AS INTEGER) AS INTEGER) AS season,
        us.club,
        them.club AS opponent,
        us.club = home_club AS at_home,
        us.goals_scored AS goals_for,
        them.goals_scored AS goals_against,
        CASE sign(goals_for - goals_against) WHEN 1 THEN 3 WHEN 0 THEN 1 ELSE 0 END AS points
    FROM fixture
    JOIN scores AS us USING (match_id)
    JOIN scores AS them USING (match_id)
    WHERE us.club <> them.club
        AND us.club IN (home_club, away_club)
        AND them.club IN (home_club, away_club)
        AND date IS NOT NULL
        AND us.goals_scored IS NOT NULL
        AND them.goals_scored IS NOT NULL
),
distinct_goals AS (
    SELECT * FROM goal
    QUALIFY row_number() OVER (PARTITION BY match_id, club, scorer_id, minute, half ORDER BY goal_id DESC) = 1
),
replay AS (
    SELECT
        games.*,
        scored.club = games.club AS ours,
        minute IS NOT NULL AND half IS NOT NULL AS timed,
        sum(CASE WHEN scored.club = games.club THEN -1 ELSE 1 END)
            OVER (PARTITION BY games.match_id, games.club ORDER BY half, minute, goal_id) AS deficit
    FROM games
    JOIN distinct_goals AS scored ON scored.match_id = games.match_id AND scored.club IN (games.club, opponent)
)
SELECT match_id, club, CAST(max(deficit) AS INTEGER) AS largest_deficit, goals_for, goals_against, points
FROM replay
WHERE points > 0
GROUP BY match_id, club, goals_for, goals_against, points
HAVING max(deficit) > 0
    AND bool_and(timed)
    AND count(*) FILTER (WHERE ours) = goals_for
    AND count(*) FILTER (WHERE NOT ours) = goals_against
