WITH parents (parent, value) AS (
    SELECT 'venue', name FROM venue
    UNION ALL SELECT 'club', name FROM club
    UNION ALL SELECT 'club_member', member_id::VARCHAR FROM club_member
    UNION ALL SELECT 'fixture', match_id::VARCHAR FROM fixture
),
children (table_name, column_name, row_key, parent, value) AS (
    SELECT 'club', 'stadium', name, 'venue', stadium FROM club
    UNION ALL SELECT 'club_member', 'club', member_id::VARCHAR, 'club', club FROM club_member
    UNION ALL SELECT 'player', 'member_id', member_id::VARCHAR, 'club_member', member_id::VARCHAR FROM player
    UNION ALL SELECT 'manager', 'member_id', member_id::VARCHAR, 'club_member', member_id::VARCHAR FROM manager
    UNION ALL SELECT 'contract', 'member_id', member_id::VARCHAR, 'club_member', member_id::VARCHAR FROM contract
    UNION ALL SELECT 'fixture', 'home_club', match_id::VARCHAR, 'club', home_club FROM fixture
    UNION ALL SELECT 'fixture', 'away_club', match_id::VARCHAR, 'club', away_club FROM fixture
    UNION ALL SELECT 'club_stat', 'match_id', club_stat_id::VARCHAR, 'fixture', match_id::VARCHAR FROM club_stat
    UNION ALL SELECT 'club_stat', 'club', club_stat_id::VARCHAR, 'club', club FROM club_stat
    UNION ALL SELECT 'goal', 'match_id', goal_id::VARCHAR, 'fixture', match_id::VARCHAR FROM goal
    UNION ALL SELECT 'goal', 'scorer_id', goal_id::VARCHAR, 'club_member', scorer_id::VARCHAR FROM goal
    UNION ALL SELECT 'goal', 'assist_id', goal_id::VARCHAR, 'club_member', assist_id::VARCHAR FROM goal
    UNION ALL SELECT 'goal', 'club', goal_id::VARCHAR, 'club', club FROM goal
    UNION ALL SELECT 'player_stat', 'match_id', stat_id::VARCHAR, 'fixture', match_id::VARCHAR FROM player_stat
    UNION ALL SELECT 'player_stat', 'member_id', stat_id::VARCHAR, 'club_member', member_id::VARCHAR FROM player_stat
)
SELECT table_name, column_name, row_key, value AS missing_value
FROM children
ANTI JOIN parents USING (parent, value)
WHERE value IS NOT NULL
