SELECT family, form, check_name, severity, mrccode, field, sum(weight)::BIGINT AS record_count, qualifier
FROM all_flags
GROUP BY ALL
