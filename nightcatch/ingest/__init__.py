"""Ingest from the drop folder into bronze: select archives, load their forms as strings, and report any issues."""
