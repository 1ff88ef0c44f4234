"""End-to-end jobs: read the feeds, run the operators, write tables, return a DataFrame."""
