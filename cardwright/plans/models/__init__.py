"""Models trained on historical payments."""
