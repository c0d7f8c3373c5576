"""Models trained on cleaned jobs."""
