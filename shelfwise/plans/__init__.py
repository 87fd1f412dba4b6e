"""Reports, cross checks and end-to-end jobs."""
