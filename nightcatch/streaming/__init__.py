"""Streaming jobs that update tables incrementally as uploads arrive.

Tablets can be offline for weeks and their clocks get reset, so these streams use no watermarks and never drop late
records. Each function starts a query that processes the available data and stops, or keeps running if a trigger
interval is given.
"""
