"""Transformations from raw lines to pages, links, entities, relationships and weighted items."""
