"""Readers for the stored tables, always with explicit schemas."""
