-- What each archive name among the uploads and in the lineage says.
WITH names AS (
    SELECT file_name FROM device_archives UNION SELECT file_name FROM ento_collection UNION SELECT file_name
        FROM hbo_household
), parsed AS (
    SELECT file_name, regexp_extract(
        file_name,
        '(?i)^field_entomology_(?:v([0-9.]+)_)?([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}_[0-9]{2})\.zip$',
        ['version', 'device', 'stamp']
    ) AS parts
    FROM names
)
SELECT file_name, parts.device, nullif(parts.version, '') AS version,
    try_strptime(parts.stamp, '%Y-%m-%d_%H_%M') AS uploaded_at
FROM parsed
WHERE uploaded_at IS NOT NULL
