-- Rounded in whole hundredths, because a floating-point mean can land on the wrong side of a half.
WITH totals AS (
    SELECT club, CAST(sum(possession) * 100 AS BIGINT) AS hundredths, nullif(count(possession), 0) AS n
    FROM club_stat
    GROUP BY club
)
SELECT
    club,
    CAST(sign(hundredths) * ((2 * abs(hundredths) + n) // (2 * n)) * 0.01 AS DECIMAL(5, 2))
        AS avg_possession_percentage
FROM totals
