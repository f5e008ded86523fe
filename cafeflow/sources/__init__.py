"""Readers for the café tables: explicit schemas, no inference."""
