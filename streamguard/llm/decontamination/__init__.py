"""Benchmark decontamination: detect documents that contain benchmark items."""
