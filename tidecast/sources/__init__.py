"""Readers and writers for tables, text feeds, series records and models."""
