"""Screen state vectors for close approaches."""
