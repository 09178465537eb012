SELECT goal_id, 'body_part' AS column_name, body_part AS bad_value
FROM goal
WHERE body_part NOT IN ('Left Foot', 'Right Foot', 'Head', 'Other')
UNION ALL
SELECT goal_id, 'method', method
FROM goal
WHERE method NOT IN ('Open Play', 'Penalty', 'Free Kick')
