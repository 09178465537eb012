-- A season review in Spark SQL: the script that sql_script_run answers unless it is given another.

-- Cities by the seats in their grounds
SELECT city, count(*) AS grounds, sum(capacity) AS seats
FROM venue
WHERE city IS NOT NULL
GROUP BY city
ORDER BY seats DESC, city;

-- Clubs that are older than their ground
SELECT club.name AS club, venue.name AS ground, venue.year_opened - club.founding_year AS years_elsewhere
FROM club
JOIN venue ON venue.name = club.stadium
WHERE club.founding_year < venue.year_opened
ORDER BY years_elsewhere DESC, club;

-- Managers by titles, with what they are paid
SELECT name, club, titles, years_of_service, weekly_wage_pounds
FROM manager
JOIN club_member USING (member_id)
LEFT JOIN contract USING (member_id)
ORDER BY titles DESC, member_id;

-- Height, wage and market value by position
SELECT
    position,
    count(*) AS players,
    round(avg(height), 2) AS mean_height,
    round(avg(weekly_wage_pounds), 2) AS mean_wage,
    round(avg(market_value_euros), 2) AS mean_value
FROM player
JOIN club_member USING (member_id)
LEFT JOIN contract USING (member_id)
GROUP BY position
ORDER BY players DESC, position;

-- Home advantage month by month
SELECT
    trunc(date, 'MONTH') AS month_start,
    avg(goals_scored) FILTER (WHERE club = home_club) AS home_goals,
    avg(goals_scored) FILTER (WHERE club = away_club) AS away_goals,
    avg(possession) FILTER (WHERE club = home_club) AS home_possession
FROM club_stat
JOIN fixture USING (match_id)
WHERE date IS NOT NULL
GROUP BY month_start
ORDER BY month_start;

-- Clubs by goals from set pieces
SELECT
    club,
    count(*) AS goals,
    count_if(method = 'Penalty') AS penalties,
    count_if(method = 'Free Kick') AS free_kicks
FROM goal
GROUP BY club
ORDER BY penalties + free_kicks DESC, club;

-- Booked players by cards
WITH offences AS (
    SELECT member_id, sum(red_cards) AS reds, sum(yellow_cards) AS yellows, sum(fouls_committed) AS fouls
    FROM player_stat
    GROUP BY member_id
)
SELECT name, club, reds, yellows, fouls
FROM offences
JOIN club_member USING (member_id)
WHERE reds > 0 OR yellows > 0
ORDER BY reds DESC, yellows DESC, member_id;

-- Players by the share of their passes that arrive
WITH passing AS (
    SELECT member_id, sum(passes_attempted) AS attempted, sum(passes_completed) AS completed
    FROM player_stat
    WHERE passes_completed <= passes_attempted
    GROUP BY member_id
)
SELECT name, club, attempted, round(100 * try_divide(completed, attempted), 1) AS completion_percentage
FROM passing
JOIN club_member USING (member_id)
ORDER BY completion_percentage DESC, member_id;
