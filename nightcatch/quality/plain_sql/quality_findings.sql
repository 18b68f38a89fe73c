SELECT form, check_name, mrccode, field, qualifier, hhid, session_id, clocation, sum(weight)::BIGINT AS record_count
FROM all_flags WHERE weight > 0
GROUP BY ALL
