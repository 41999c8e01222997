"""Encyclopedia pageview jobs."""
