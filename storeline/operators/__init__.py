"""The shop's data jobs, grouped by business area."""
