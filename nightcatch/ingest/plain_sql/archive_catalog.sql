SELECT *, row_number() OVER (PARTITION BY device ORDER BY uploaded_at DESC, file_name) = 1 AS is_latest
FROM archive_names SEMI JOIN device_archives USING (file_name)
