"""Jobs that process individual close-approach detections (hits)."""
