WITH natural_keys AS (
    SELECT 'club' AS table_name, NULL AS match_id, stadium AS key_value FROM club
    UNION ALL
    SELECT 'club_stat', match_id, club FROM club_stat WHERE match_id IS NOT NULL
    UNION ALL
    SELECT 'player_stat', match_id, CAST(member_id AS VARCHAR) FROM player_stat WHERE match_id IS NOT NULL
)
SELECT *, count(*) AS row_count
FROM natural_keys
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
