"""Jobs on the bipartite user-movie rating graph."""
