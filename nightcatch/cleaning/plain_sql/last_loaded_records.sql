-- After the session rules: the different rows, and of those with a complete physical key the last loaded.
WITH renamed AS (
    SELECT * FROM session_rule_trail QUALIFY row_number() OVER (PARTITION BY row_id
        ORDER BY rule_id DESC NULLS LAST) = 1
), different AS (
    SELECT DISTINCT * EXCLUDE (row_id, rule_id), IF(form = 'ento_collection', answers[3], 'any') AS place FROM renamed
)
SELECT * EXCLUDE (place)
FROM different
QUALIFY is_blank(uniqueid) OR is_blank(place) OR 1 = row_number() OVER (
    PARTITION BY form, uniqueid, place
    ORDER BY extracted_at DESC, file_name DESC, [coalesce('+' || answer, '') FOR answer IN answers] DESC, lineage DESC
)
