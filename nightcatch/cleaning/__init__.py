"""Bronze-to-silver cleaning: apply manual corrections and deduplicate to the latest version of each record."""
