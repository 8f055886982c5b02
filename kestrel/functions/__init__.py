"""Shared constants and column helpers."""
