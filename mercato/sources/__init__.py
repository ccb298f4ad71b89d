"""Reading raw exports and publishing final tables."""
