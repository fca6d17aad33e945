"""End-to-end jobs that read the dumps and write their outputs."""
