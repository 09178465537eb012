WITH scores AS (
    SELECT * FROM club_stat
    WHERE match_id IS NOT NULL AND club IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, club ORDER BY club_stat_id DESC) = 1
),
distinct_goals AS (
    SELECT * FROM goal
    QUALIFY row_number() OVER (PARTITION BY match_id, club, scorer_id, minute, half ORDER BY goal_id DESC) = 1
),
appearances AS (
    SELECT * FROM player_stat
    WHERE match_id IS NOT NULL AND member_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, member_id ORDER BY stat_id DESC) = 1
),
compared AS (
    SELECT
        match_id,
        club,
        goals_scored,
        (SELECT count(*) FROM distinct_goals AS g WHERE g.match_id = s.match_id AND g.club = s.club) AS goal_count,
        (
            SELECT CAST(coalesce(sum(goals), 0) AS BIGINT)
            FROM appearances AS a JOIN club_member AS m USING (member_id)
            WHERE a.match_id = s.match_id AND m.club = s.club
        ) AS player_goals
    FROM scores AS s
)
SELECT * FROM compared WHERE goals_scored <> goal_count OR goals_scored <> player_goals
