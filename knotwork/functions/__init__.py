"""Column expressions for schemaless JSON and name normalisation."""
