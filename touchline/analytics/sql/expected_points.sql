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
appearances AS (
    SELECT * FROM player_stat
    WHERE match_id IS NOT NULL AND member_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, member_id ORDER BY stat_id DESC) = 1
),
chances AS (
    SELECT match_id, club, CAST(sum(xg) AS DOUBLE) AS mean
    FROM appearances
    JOIN club_member USING (member_id)
    GROUP BY match_id, club
    HAVING mean >= 0
),
likelihoods AS (
    SELECT match_id, club, n, CASE WHEN n = 0 THEN exp(-mean) ELSE exp(n * ln(mean) - mean - lgamma(n + 1)) END AS p
    FROM (SELECT *, unnest(range(CASE WHEN mean = 0 THEN 1 ELSE CAST(2 * mean + 40 AS BIGINT) END)) AS n FROM chances)
),
deserved AS (
    SELECT
        season,
        games.club,
        points,
        sum(us.p * them.p * CASE sign(us.n - them.n) WHEN 1 THEN 3 WHEN 0 THEN 1 ELSE 0 END) AS expected
    FROM games
    JOIN likelihoods AS us ON us.match_id = games.match_id AND us.club = games.club
    JOIN likelihoods AS them ON them.match_id = games.match_id AND them.club = opponent
    GROUP BY games.match_id, season, games.club, points
)
SELECT season, club, count(*) AS matches, CAST(sum(points) AS BIGINT) AS points, sum(expected) AS expected_points
FROM deserved
GROUP BY season, club
