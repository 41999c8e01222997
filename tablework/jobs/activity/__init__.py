"""Jobs for phone motion sensor readings, from raw file ingestion to hourly counts."""
