-- The dated collections of enrolled sites, each with the spell of days of its site and method that it falls in.
WITH dated AS (
    SELECT *, as_day(dateofcollection) AS day FROM silver_collection JOIN study_sites USING (mrccode)
        WHERE day IS NOT NULL
), days AS (
    SELECT *, coalesce(day - lag(day) OVER (PARTITION BY mrccode, datasource ORDER BY day) > 2, true) AS opens
    FROM (SELECT DISTINCT mrccode, datasource, day FROM dated)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY mrccode, datasource ORDER BY day)::INTEGER AS round FROM days
)
SELECT *, min(day) OVER spell AS first_day, max(day) OVER spell AS last_day,
    dense_rank() OVER (spell ORDER BY day) AS night,
    IF(first_day = last_day, first_day::VARCHAR, first_day || ' / ' || last_day) AS dates
FROM dated JOIN numbered USING (mrccode, datasource, day)
WINDOW spell AS (PARTITION BY mrccode, datasource, round)
