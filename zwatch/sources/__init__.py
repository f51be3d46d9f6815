"""Readers, conforming casts, writers and synthetic table sources."""
