"""End-to-end jobs that read input, run operators, warn about skipped data and write results."""
