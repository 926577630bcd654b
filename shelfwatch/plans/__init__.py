"""Reports and analytics, each a composition of operators over source tables."""
