"""Models trained on weather readings."""
