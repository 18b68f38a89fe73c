SELECT * EXCLUDE (swver, survey_id, lastmod, run_uuid, file_name, file_path, country, community, extracted_at)
FROM silver_person SEMI JOIN export_visits_households USING (session_id)
