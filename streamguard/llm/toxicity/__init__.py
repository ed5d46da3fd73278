"""Toxicity filtering with a convolutional text classifier and per-language thresholds."""
