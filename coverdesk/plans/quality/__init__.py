"""Data quality checks that run on the source tables before reports are built."""
