"""Spark utilities shared by all jobs: session setup, scratch storage and skew handling."""
