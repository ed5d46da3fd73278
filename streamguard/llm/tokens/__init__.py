"""Compact file storage for token ids, with random access to any token."""
