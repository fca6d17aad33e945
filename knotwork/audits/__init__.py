"""Data quality reports on records that a build would reject, merge, duplicate or drop."""
