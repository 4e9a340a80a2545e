"""Runnable jobs: each function takes a session and the folder holding the catalogue
tables, reads what it needs and returns the result DataFrame. Parameters have the
defaults the dashboards and tools use and can be overridden by keyword."""
