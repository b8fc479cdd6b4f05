"""End-to-end jobs that compose operators to read input files and save results."""
