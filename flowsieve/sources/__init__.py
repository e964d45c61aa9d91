"""Readers and writers for tables, raw files, saved models and evidence."""
