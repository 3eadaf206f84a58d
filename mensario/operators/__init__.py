"""General-purpose DataFrame operators used to build jobs."""
