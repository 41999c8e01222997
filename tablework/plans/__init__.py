"""Inspect and tune Spark execution: query plans, size estimates, caching, partitioning and timing."""
