"""End-to-end jobs that chain operators and write to the given output directories."""
