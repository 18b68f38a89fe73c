"""Build typed gold tables from silver and publish them to the stable layer for analysts."""
