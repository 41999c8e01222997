"""Retail jobs: product catalog and orders."""
