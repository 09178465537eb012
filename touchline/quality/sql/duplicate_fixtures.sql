WITH scores AS (
    SELECT * FROM club_stat
    QUALIFY row_number() OVER (PARTITION BY match_id, club ORDER BY club_stat_id DESC) = 1
)
SELECT
    *,
    min(match_id) OVER copies AS main_id,
    (
        SELECT count(goals_scored) = 2 FROM scores
        WHERE scores.match_id = fixture.match_id AND club IN (home_club, away_club)
    ) AS has_score
FROM fixture
WHERE date IS NOT NULL AND home_club IS NOT NULL AND away_club IS NOT NULL
WINDOW copies AS (PARTITION BY date, home_club, away_club)
QUALIFY count(*) OVER copies > 1
