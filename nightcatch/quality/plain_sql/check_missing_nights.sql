SELECT * EXCLUDE (family, qualifier), try_cast(qualifier AS DATE) AS night FROM issue_counts
    WHERE family = 'missing_nights'
