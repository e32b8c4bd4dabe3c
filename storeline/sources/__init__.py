"""Reading stored tables and raw logs, landing logs, and writing results."""
