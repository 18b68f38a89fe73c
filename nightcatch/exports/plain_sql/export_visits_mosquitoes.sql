FROM labelled_mosquitoes SEMI JOIN export_visits_collections USING (label, session_id)
