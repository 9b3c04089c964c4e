"""Composed jobs: the gold layer build, refresh, export, typed tables and incremental loads."""
