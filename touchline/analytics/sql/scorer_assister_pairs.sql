WITH distinct_goals AS (
    SELECT * FROM goal
    QUALIFY row_number() OVER (PARTITION BY match_id, club, scorer_id, minute, half ORDER BY goal_id DESC) = 1
)
SELECT
    scored.club,
    CAST(row_number() OVER (PARTITION BY scored.club ORDER BY count(*) DESC, assist_id, scorer_id) AS INTEGER)
        AS pair_rank,
    assist_id,
    assister.name AS assister_name,
    scorer_id,
    scorer.name AS scorer_name,
    count(*) AS goals
FROM distinct_goals AS scored
JOIN club_member AS assister ON assister.member_id = assist_id
JOIN club_member AS scorer ON scorer.member_id = scorer_id
WHERE scored.club IS NOT NULL AND assist_id <> scorer_id
GROUP BY scored.club, assist_id, assister.name, scorer_id, scorer.name
QUALIFY pair_rank <= 3
