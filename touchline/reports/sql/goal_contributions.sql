-- Written as yyyymmdd numbers, two dates are 10000 apart for each completed year.
SELECT
    name,
    position,
    market_value_euros,
    (20230811 - CAST(strftime(date_of_birth, '%Y%m%d') AS INTEGER)) // 10000 AS age_at_season_start,
    CAST(sum(coalesce(goals + assists, 0)) AS BIGINT) AS goal_contributions
FROM player_stat
JOIN player USING (member_id)
JOIN club_member USING (member_id)
GROUP BY ALL
