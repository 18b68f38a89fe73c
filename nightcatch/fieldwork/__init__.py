"""Fieldwork progress tracking: collection rounds, aspiration visits and missing records."""
