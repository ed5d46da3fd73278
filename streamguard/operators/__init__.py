"""Reusable, skew-resistant DataFrame transformations that avoid concentrating a hot key in a single task."""
