-- Persons with their date, age and a usable number.
-- Until the end of May 2026 residents were observed from 6 pm to 6 am only, so whatever the other six hours hold
-- for those nights means "not applicable". The date is compared as it was typed.
-- Not judged where dateofobservation <= '2026-05-31': obs_4_5pm, obs_5_6pm
-- Not judged where dateofobservation <= '2026-05-31': obs_6_7am, obs_7_8am, obs_8_9am, obs_9_10am
WITH persons AS (
    SELECT *, dateofobservation <= '2026-05-31' AS short_night FROM numbered_hbo_person
)
SELECT
    * EXCEPT (obs_4_5pm, obs_5_6pm, obs_6_7am, obs_7_8am, obs_8_9am, obs_9_10am),
    IF(short_night, -6, as_integer(obs_4_5pm)) AS obs_4_5pm,
    IF(short_night, -6, as_integer(obs_5_6pm)) AS obs_5_6pm,
    IF(short_night, -6, as_integer(obs_6_7am)) AS obs_6_7am,
    IF(short_night, -6, as_integer(obs_7_8am)) AS obs_7_8am,
    IF(short_night, -6, as_integer(obs_8_9am)) AS obs_8_9am,
    IF(short_night, -6, as_integer(obs_9_10am)) AS obs_9_10am,
    as_day(dateofobservation) AS observation_date,
    coalesce(repeat_position, as_integer(individualnum)) AS individual_number,
    as_decimal(age) AS age_years
FROM persons
