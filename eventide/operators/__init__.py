"""Reusable DataFrame operators: running scans, windows, joins, arrival-order flags, changelogs, masking."""
