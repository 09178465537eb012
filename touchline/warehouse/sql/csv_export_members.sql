SELECT
    member_id,
    CASE WHEN name NOT IN ('', 'NULL', 'NA', 'N/A', 'NaN') THEN name END AS name,
    date_of_birth,
    CASE WHEN nationality NOT IN ('', 'NULL', 'NA', 'N/A', 'NaN') THEN nationality END AS nationality,
    CASE WHEN club NOT IN ('', 'NULL', 'NA', 'N/A', 'NaN') THEN club END AS club,
    height
FROM club_member
