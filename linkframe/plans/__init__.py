"""End-to-end jobs, each driven by a single job configuration."""
