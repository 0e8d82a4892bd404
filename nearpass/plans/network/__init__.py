"""Graph analysis of close approaches between objects."""
