"""Data sources for feeds and denylists."""
