"""Reports and analytics over the landed sales tables."""
