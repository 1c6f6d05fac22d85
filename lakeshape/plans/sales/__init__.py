"""Sales star-schema reporting."""
