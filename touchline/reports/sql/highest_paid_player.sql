SELECT name, weekly_wage_pounds
FROM contract
JOIN club_member USING (member_id)
WHERE member_id IN (SELECT member_id FROM player)
QUALIFY row_number() OVER (ORDER BY weekly_wage_pounds DESC NULLS LAST, name NULLS FIRST) = 1
