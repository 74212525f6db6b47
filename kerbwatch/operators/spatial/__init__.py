"""Exact radius searches and density clustering on a sphere, using grid-based spatial joins."""
