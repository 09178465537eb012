WITH scores AS (
    SELECT * FROM club_stat
    QUALIFY row_number() OVER (PARTITION BY match_id, club ORDER BY club_stat_id DESC) = 1
),
appearances AS (
    SELECT *, CAST(year(date) - CAST(month(date) < 7 AS INTEGER) AS INTEGER) AS season
    FROM player_stat
    JOIN fixture USING (match_id)
    WHERE member_id IS NOT NULL AND date IS NOT NULL AND home_club <> away_club
    QUALIFY row_number() OVER (PARTITION BY match_id, member_id ORDER BY stat_id DESC) = 1
),
involved AS (
    SELECT member_id, season, club, count(*) AS matches
    FROM (SELECT member_id, season, unnest([home_club, away_club]) AS club FROM appearances)
    GROUP BY ALL
),
sided AS (
    SELECT
        a.*,
        m.name,
        CASE
            WHEN m.club IS NULL THEN NULL
            WHEN home.matches > away.matches THEN home_club
            WHEN home.matches < away.matches THEN away_club
            WHEN m.club IN (home_club, away_club) THEN m.club
        END AS own,
        CASE own WHEN home_club THEN away_club WHEN away_club THEN home_club END AS opponent
    FROM appearances AS a
    JOIN involved AS home ON home.member_id = a.member_id AND home.season = a.season AND home.club = home_club
    JOIN involved AS away ON away.member_id = a.member_id AND away.season = a.season AND away.club = away_club
    LEFT JOIN club_member AS m ON m.member_id = a.member_id
)
SELECT
    s.match_id,
    s.member_id,
    season,
    date,
    name,
    position,
    own AS club,
    opponent,
    own = home_club AS at_home,
    CASE WHEN them.goals_scored IS NOT NULL THEN us.goals_scored END AS goals_for,
    CASE WHEN us.goals_scored IS NOT NULL THEN them.goals_scored END AS goals_against,
    minutes,
    goals,
    xg
FROM sided AS s
LEFT JOIN player ON player.member_id = s.member_id
LEFT JOIN scores AS us ON us.match_id = s.match_id AND us.club = own
LEFT JOIN scores AS them ON them.match_id = s.match_id AND them.club = opponent
