"""Population projections: clean load and trend reports."""
