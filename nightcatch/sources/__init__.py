"""Data sources and sinks: study folders, tablet archives, lake layers and CSV deliveries."""
