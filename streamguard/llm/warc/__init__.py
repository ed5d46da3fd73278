"""Support for WARC 1.1 (ISO 28500) web archives, including segmented and revisit records."""
