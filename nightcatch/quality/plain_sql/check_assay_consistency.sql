SELECT * EXCLUDE (family, qualifier) FROM issue_counts WHERE family = 'assay_consistency'
