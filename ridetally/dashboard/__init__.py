"""Metrics for the ridership dashboard. Each function accepts any subset of the stored facts."""
