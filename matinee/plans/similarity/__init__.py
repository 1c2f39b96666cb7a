"""Movie and user similarity."""
