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
starters AS (
    SELECT match_id, club, member_id FROM appearances JOIN club_member USING (member_id) WHERE started
)
SELECT
    a.member_id AS member_a,
    b.member_id AS member_b,
    club,
    count(*) AS starts,
    CAST(sum(points) AS BIGINT) AS points,
    CAST(sum(goals_for - goals_against) AS BIGINT) AS goal_difference
FROM games
JOIN starters AS a USING (match_id, club)
JOIN starters AS b USING (match_id, club)
WHERE a.member_id < b.member_id
GROUP BY a.member_id, b.member_id, club
HAVING count(*) >= 10
