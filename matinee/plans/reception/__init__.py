"""Movie reception metrics based on reviews, ratings and tags."""
