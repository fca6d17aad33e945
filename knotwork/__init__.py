"""Build, validate and maintain a weighted knowledge graph on Spark."""
