WITH RECURSIVE links AS (
    SELECT home_club AS club, away_club AS other FROM fixture
    UNION
    SELECT away_club, home_club FROM fixture
),
reachable AS (
    SELECT DISTINCT club, club AS other FROM links WHERE club IS NOT NULL
    UNION
    SELECT reachable.club, links.other
    FROM reachable
    JOIN links ON links.club = reachable.other
    WHERE links.other IS NOT NULL
)
SELECT club, min(other) AS group_name, count(*) AS group_size
FROM reachable
GROUP BY club
