"""Model families and shared utilities: input preparation, bounded scoring, persistence and search."""
