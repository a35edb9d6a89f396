"""Per-request reports: row selection, metric validation, publishing and backups."""
