"""Models fitted to viewing history."""
