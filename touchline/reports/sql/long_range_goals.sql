SELECT count(*) FILTER (WHERE yards_out > 18) AS goals_outside_box
FROM goal
