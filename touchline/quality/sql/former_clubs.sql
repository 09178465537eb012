WITH elsewhere AS (
    SELECT DISTINCT member_id, club, fixture.*
    FROM player_stat
    JOIN club_member USING (member_id)
    JOIN fixture USING (match_id)
    WHERE home_club <> away_club AND club NOT IN (home_club, away_club)
),
likely AS (
    SELECT member_id, likely_club
    FROM (SELECT member_id, unnest([home_club, away_club]) AS likely_club FROM elsewhere)
    GROUP BY member_id, likely_club
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY count(*) DESC, likely_club) = 1
)
SELECT member_id, club, count(*) AS foreign_matches, min(date) AS first_date, max(date) AS last_date, likely_club
FROM elsewhere
JOIN likely USING (member_id)
GROUP BY ALL
