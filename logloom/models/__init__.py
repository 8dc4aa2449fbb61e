"""Models trained on logs: bot detection, traffic forecasting and log template mining."""
