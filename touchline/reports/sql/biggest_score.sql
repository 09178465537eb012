SELECT club, goals_scored
FROM club_stat
QUALIFY row_number() OVER (ORDER BY goals_scored DESC NULLS LAST, club NULLS FIRST) = 1
