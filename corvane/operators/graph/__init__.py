"""Degrees, PageRank, strongly connected components and triangles of a directed multigraph."""
