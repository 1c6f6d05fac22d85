"""The store file: load, quarantine report, upsert and summaries."""
