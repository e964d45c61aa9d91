"""Analyses of parsed traffic. Each function takes DataFrames and any thresholds it needs."""
