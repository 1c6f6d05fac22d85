"""Orders table, change feed, history and time travel."""
