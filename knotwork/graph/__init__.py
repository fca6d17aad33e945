"""Weights, connected components, distances and neighbourhoods of the link and class graphs."""
