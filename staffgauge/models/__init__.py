"""Models trained on the feeds: risk scores, forecasts and suggestions."""
