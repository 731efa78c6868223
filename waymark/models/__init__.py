"""Models trained on map and request data."""
