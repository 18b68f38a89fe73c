SELECT *, '' AS qualifier, 1 AS weight FROM (FROM flagged_answers UNION ALL BY NAME FROM flagged_records)
UNION ALL BY NAME
FROM flagged_tallies
