"""Readers for source tables and CSV exports, all using explicit schemas."""
