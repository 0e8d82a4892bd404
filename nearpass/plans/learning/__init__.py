"""Models trained on catalogs and historical forecasts."""
