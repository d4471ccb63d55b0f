"""Resale domain logic: column definitions, feature sets, market reports and end-to-end jobs."""
