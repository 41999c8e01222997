"""Tabular machine learning: recommendation, clustering, classification, regression, evaluation and run tracking."""
