"""Output sinks that let a job restart safely after an interruption at any point."""
