"""Support case analytics: backlog, resolution times and affected devices."""
