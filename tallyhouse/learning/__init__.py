"""Machine learning models trained on the club's historical data."""
