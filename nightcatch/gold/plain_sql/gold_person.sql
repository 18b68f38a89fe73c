SELECT
    * REPLACE (
        IF(dateofobservation <= '2026-05-31', '-6', as_integer(obs_4_5pm)::VARCHAR) AS obs_4_5pm,
        IF(dateofobservation <= '2026-05-31', '-6', as_integer(obs_5_6pm)::VARCHAR) AS obs_5_6pm,
        IF(dateofobservation <= '2026-05-31', '-6', as_integer(obs_6_7am)::VARCHAR) AS obs_6_7am,
        IF(dateofobservation <= '2026-05-31', '-6', as_integer(obs_7_8am)::VARCHAR) AS obs_7_8am,
        IF(dateofobservation <= '2026-05-31', '-6', as_integer(obs_8_9am)::VARCHAR) AS obs_8_9am,
        IF(dateofobservation <= '2026-05-31', '-6', as_integer(obs_9_10am)::VARCHAR) AS obs_9_10am
    ),
    as_day(dateofobservation) AS observation_date,
    IF(
        count(*) OVER (PARTITION BY session_id, individualnum) > 1,
        row_number() OVER (PARTITION BY session_id ORDER BY starttime NULLS LAST, uniqueid NULLS LAST, p)::INTEGER,
        as_integer(individualnum)
    ) AS individual_number,
    as_decimal(age) AS age_years
FROM silver_person p
