"""Models trained on the events and their features."""
