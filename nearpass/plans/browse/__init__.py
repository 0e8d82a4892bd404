"""Clean, filter and summarise stored events for browsing."""
