"""Readers and writers for tables, directories and broker topics."""
