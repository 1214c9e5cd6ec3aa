"""Readers of the raw feeds and the written tables."""
