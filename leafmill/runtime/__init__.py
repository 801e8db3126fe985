"""Shared Spark runtime utilities: sessions, scratch storage, skew handling and Arrow helpers."""
