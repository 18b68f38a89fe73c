-- Insecticide test sites with their date and the declared number of tests.
SELECT
    *,
    as_day(assaydate) AS assay_date,
    as_integer(nassays) AS assay_count
FROM silver_pheno_site
