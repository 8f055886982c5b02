"""Declared-schema readers: delimited text, header-bound CSV, JSON items, bulk loads, catalog tables."""
