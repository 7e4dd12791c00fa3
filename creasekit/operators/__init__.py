"""General DataFrame operators used by the match jobs."""
