"""Semantic search and clustering of articles."""
