WITH RECURSIVE pairings AS (
    SELECT DISTINCT
        CAST(year(date) - CAST(month(date) < 7 AS INTEGER) AS INTEGER) AS season,
        unnest([home_club, away_club]) AS club,
        unnest([away_club, home_club]) AS other
    FROM fixture
    WHERE date IS NOT NULL AND home_club <> away_club
),
close AS (
    SELECT DISTINCT p.*
    FROM pairings AS p
    JOIN pairings AS q ON q.season = p.season AND q.club = p.club
    JOIN pairings AS r ON r.season = p.season AND r.club = p.other AND r.other = q.other
),
links AS (
    SELECT * FROM close
    UNION ALL
    SELECT * FROM pairings AS p
    WHERE NOT EXISTS (SELECT * FROM close WHERE close.season = p.season AND close.club IN (p.club, p.other))
),
reachable AS (
    SELECT * FROM links
    UNION
    SELECT links.season, reachable.club, links.other
    FROM reachable
    JOIN links ON links.season = reachable.season AND links.club = reachable.other
),
divisions AS (
    SELECT season, club, min(other) AS division FROM reachable GROUP BY ALL
),
scores AS (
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
)
SELECT
    season,
    club,
    division,
    count(*) AS games_played,
    count(*) FILTER (WHERE points = 3) AS wins,
    count(*) FILTER (WHERE points = 1) AS draws,
    count(*) FILTER (WHERE points = 0) AS losses,
    CAST(sum(goals_for) AS BIGINT) AS goals_for,
    CAST(sum(goals_against) AS BIGINT) AS goals_against,
    CAST(sum(points) AS BIGINT) AS points,
    CAST(sum(CASE WHEN at_home THEN points ELSE 0 END) AS BIGINT) AS home_points,
    CAST(sum(CASE WHEN at_home THEN 0 ELSE points END) AS BIGINT) AS away_points,
    rank() OVER (PARTITION BY season, division ORDER BY sum(points) DESC, sum(goals_for - goals_against) DESC) AS place
FROM games
JOIN divisions USING (season, club)
JOIN (SELECT season, club AS opponent, division FROM divisions) USING (season, opponent, division)
GROUP BY season, club, division
