"""Readers and writers for corpora, splits, models and tables that are updated in place."""
