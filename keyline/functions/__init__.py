"""Column functions: timestamp clean-up, map helpers and row helpers."""
