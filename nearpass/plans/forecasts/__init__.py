"""Compare and merge forecasts across consecutive daily runs."""
