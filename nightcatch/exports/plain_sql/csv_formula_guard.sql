SELECT regexp_replace(COLUMNS(*), '^([=+@\t\r-])', '''\1')
FROM (SELECT site_id, district, subcounty, village, assaydate, nassays, uniqueid FROM pheno_site)
