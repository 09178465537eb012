WITH scores AS (
    SELECT * FROM club_stat
    QUALIFY row_number() OVER (PARTITION BY match_id, club ORDER BY club_stat_id DESC) = 1
)
SELECT
    fixture.match_id,
    CAST(year(date) - CAST(month(date) < 7 AS INTEGER) AS INTEGER) AS season,
    date,
    home_club,
    away_club,
    home.goals_scored AS home_goals,
    away.goals_scored AS away_goals,
    home.possession AS home_possession,
    away.possession AS away_possession,
    CASE sign(home_goals - away_goals) WHEN 1 THEN 'home' WHEN 0 THEN 'draw' ELSE 'away' END AS outcome
FROM fixture
JOIN scores AS home ON home.match_id = fixture.match_id AND home.club = home_club
JOIN scores AS away ON away.match_id = fixture.match_id AND away.club = away_club
WHERE date IS NOT NULL AND home_club <> away_club AND home_goals IS NOT NULL AND away_goals IS NOT NULL
