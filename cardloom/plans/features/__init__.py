"""Feature tables with one row per card or per merchant."""
