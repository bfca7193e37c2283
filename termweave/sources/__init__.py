"""Readers and writers for tables, document folders, predictions files, saved models and versioned outputs."""
