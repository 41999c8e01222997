"""Personnel record jobs."""
