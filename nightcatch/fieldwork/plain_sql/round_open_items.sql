SELECT mrccode, site, round, collection_type, '' AS hhid, date_text, clocation, status FROM round_short_counts
UNION ALL SELECT mrccode, site, round, 'HBO', coalesce(hhid, ''), date_text, '', status FROM round_observation_gaps
UNION ALL SELECT mrccode, site, NULL, 'HBO', coalesce(hhid, ''), date_text, '', status FROM round_person_counts
