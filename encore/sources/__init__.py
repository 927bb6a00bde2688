"""Readers and writers for play tables, factor tables, vector text and the tuning-trial log."""
