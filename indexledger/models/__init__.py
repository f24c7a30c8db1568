"""Models trained on the snapshot history. Each is evaluated only on held-out data."""
