"""Machine learning models trained on data from all users."""
