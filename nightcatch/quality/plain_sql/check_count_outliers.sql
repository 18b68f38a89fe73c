SELECT * EXCLUDE (family, qualifier), qualifier AS location FROM issue_counts WHERE family = 'count_outliers'
