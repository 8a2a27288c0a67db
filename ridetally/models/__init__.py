"""Statistical models of ridership: typical levels, trends, forecasts and site clustering."""
