"""Pipeline orchestration: deployment settings, stage definitions and running the stages in order."""
