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
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY club ORDER BY date, match_id) AS game_no,
        row_number() OVER (PARTITION BY club, points > 0 ORDER BY date, match_id) AS unbeaten_no,
        count(*) OVER (PARTITION BY club) AS played
    FROM games
)
SELECT
    club,
    count(*) AS matches,
    count(*) FILTER (WHERE points = 3) AS wins,
    min(date) AS first_date,
    max(date) AS last_date,
    bool_or(game_no = played) AS ongoing
FROM numbered
WHERE points > 0
GROUP BY club, game_no - unbeaten_no
QUALIFY row_number() OVER (PARTITION BY club ORDER BY count(*) DESC, min(game_no)) = 1
