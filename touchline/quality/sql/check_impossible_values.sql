WITH judged AS (
    SELECT
        'contract' AS table_name,
        member_id AS row_id,
        end_date < start_date AS ends_before_it_starts,
        weekly_wage_pounds < 0 AS negative_wage
    FROM contract
    UNION ALL BY NAME
    SELECT 'fixture' AS table_name, match_id AS row_id, home_club = away_club AS club_plays_itself
    FROM fixture
    UNION ALL BY NAME
    SELECT
        'club_stat' AS table_name,
        club_stat_id AS row_id,
        goals_scored < 0 AS negative_score,
        possession < 0 OR possession > 100 AS possession_out_of_range
    FROM club_stat
    UNION ALL BY NAME
    SELECT
        'goal' AS table_name,
        goal_id AS row_id,
        assist_id = scorer_id AS assisted_by_scorer,
        least(xg, psxg) < 0 OR greatest(xg, psxg) > 1 AS probability_out_of_range,
        half NOT IN (1, 2) OR minute < CASE half WHEN 2 THEN 46 ELSE 0 END AS minute_outside_half
    FROM goal
    UNION ALL BY NAME
    SELECT
        'player_stat' AS table_name,
        stat_id AS row_id,
        passes_completed > passes_attempted AS more_passes_completed_than_attempted,
        dribbles_completed > dribbles_attempted AS more_dribbles_completed_than_attempted,
        shots_on_target > shots_attempted AS more_shots_on_target_than_shots,
        pens_made > pens_attempted AS more_penalties_scored_than_taken,
        saves > sot_against AS more_saves_than_shots_faced,
        started AND subbed_in AS started_and_came_on
    FROM player_stat
)
SELECT table_name, CAST(row_id AS VARCHAR) AS row_key, rule
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (table_name, row_id)) INTO NAME rule VALUE met)
WHERE met
