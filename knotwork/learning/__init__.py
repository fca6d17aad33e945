"""Models for knowledge graph completion."""
