SELECT count(*) FILTER (WHERE nationality = 'Spain') AS spanish_members
FROM club_member
