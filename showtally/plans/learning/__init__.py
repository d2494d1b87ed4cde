"""Models trained on closed business days, and their recommendations."""
