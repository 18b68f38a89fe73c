WITH hourly AS (
    SELECT mrccode, unnest(range(3, 15))::INTEGER AS chour, unnest(hours[3:14]) AS code
    FROM checked_records JOIN study_sites USING (mrccode) WHERE form = 'hbo_person'
), counted AS (
    SELECT mrccode, chour, count(*) AS present,
        count(*) FILTER (as_number(code) = 1) AS under_net,
        count(*) FILTER (as_number(code) = 2) AS outdoors,
        count(*) FILTER (as_number(code) IN (3, 4)) AS indoors_exposed
    FROM hourly WHERE as_number(code) IN (1, 2, 3, 4) GROUP BY mrccode, chour
)
SELECT c.mrccode, c.chour, under_net, outdoors, indoors_exposed, under_net / present AS net_share,
    (outdoors * o.rate + indoors_exposed * i.rate) / present AS bites_per_person
FROM counted c
LEFT JOIN hourly_biting_rates o ON o.mrccode = c.mrccode AND o.chour = c.chour AND o.location = 'outdoor'
LEFT JOIN hourly_biting_rates i ON i.mrccode = c.mrccode AND i.chour = c.chour AND i.location = 'indoor'
