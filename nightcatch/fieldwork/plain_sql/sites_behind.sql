WITH reached AS (
    SELECT mrccode, site, max(round) AS last_round FROM spell_collections WHERE datasource = '1' GROUP BY ALL
), majority AS (
    SELECT last_round AS expected_round FROM reached
    ORDER BY count(*) OVER (PARTITION BY last_round) DESC, as_number(mrccode) NULLS LAST, mrccode LIMIT 1
)
SELECT *, (FROM majority) AS expected_round, last_round < (FROM majority) AS behind FROM reached
