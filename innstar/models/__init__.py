"""Machine learning models trained on bookings and stays."""
