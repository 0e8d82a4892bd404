"""Propagation, validation and resampling of state vectors (position and velocity)."""
