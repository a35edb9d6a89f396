"""Extracts and data sources formatted for dashboard tools."""
