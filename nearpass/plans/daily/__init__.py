"""The daily pipeline from element files to published events."""
