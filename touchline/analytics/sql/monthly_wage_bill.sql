WITH months AS (
    SELECT
        *,
        CAST(unnest(generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH)) AS DATE)
            AS month_start
    FROM contract
)
SELECT
    club,
    month_start,
    count(*) AS contracts,
    CAST(sum(coalesce(weekly_wage_pounds, 0)) AS DECIMAL(24, 2)) AS weekly_wages,
    count(*) FILTER (WHERE date_trunc('month', end_date) = month_start) AS expiring
FROM months
JOIN club_member USING (member_id)
WHERE club IS NOT NULL AND month_start >= start_date
GROUP BY club, month_start
