"""Warehouse table definitions, rule checks and the reporting model over the star schema."""
