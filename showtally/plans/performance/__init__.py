"""Performance metrics for films, cinemas and stored forecasts."""
