"""Jobs for online retail invoice lines stored in a versioned table."""
