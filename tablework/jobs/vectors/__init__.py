"""Jobs for labelled embedding vectors."""
