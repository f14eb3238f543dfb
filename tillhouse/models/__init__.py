"""Machine learning models trained on retail sales and catalogue data."""
