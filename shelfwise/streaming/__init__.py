"""Incremental versions of the reports.

Reviews and export files keep arriving; these jobs keep the reports
current without recomputing them from scratch.  Progress is kept in a
checkpoint folder, so a stopped job resumes where it left off and never
counts a row or a file twice.
"""
