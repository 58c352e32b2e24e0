"""Rating, forecasting and recommendation models fitted to season data."""
