"""CSV exports for partners: the gold tables and the first nights of each household."""
