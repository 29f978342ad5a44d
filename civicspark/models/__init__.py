"""MLlib models for hourly incident pressure and service request resolution time."""
