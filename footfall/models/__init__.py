"""Models trained on the action log. Each is saved for later scoring and evaluated on held-out data."""
