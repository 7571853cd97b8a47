"""Lake tables, state and the flows built on them (sync, checks, reports)."""
