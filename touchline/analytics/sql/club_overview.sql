WITH overview AS (
    SELECT
        c.name AS club,
        (SELECT capacity FROM venue WHERE venue.name = c.stadium) AS capacity,
        (SELECT count(*) FROM club_member AS m JOIN player USING (member_id) WHERE m.club = c.name) AS players,
        (
            SELECT CAST(coalesce(sum(market_value_euros), 0) AS DECIMAL(24, 2))
            FROM club_member AS m JOIN player USING (member_id)
            WHERE m.club = c.name
        ) AS squad_value,
        (
            SELECT CAST(coalesce(sum(titles), 0) AS BIGINT)
            FROM club_member AS m JOIN manager USING (member_id)
            WHERE m.club = c.name
        ) AS manager_titles,
        (
            SELECT CAST(coalesce(sum(weekly_wage_pounds), 0) AS DECIMAL(24, 2))
            FROM club_member AS m JOIN contract USING (member_id)
            WHERE m.club = c.name
        ) AS weekly_wages,
        (
            SELECT
                3 * count(*) FILTER (WHERE us.goals_scored > them.goals_scored)
                + count(*) FILTER (WHERE us.goals_scored = them.goals_scored)
            FROM club_stat AS us JOIN club_stat AS them USING (match_id)
            WHERE us.club = c.name AND them.club <> us.club
        ) AS points
    FROM club AS c
)
SELECT *, CAST(weekly_wages AS DOUBLE) / nullif(points, 0) AS wages_per_point
FROM overview
