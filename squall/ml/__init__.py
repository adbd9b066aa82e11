"""Feature preparation, models and evaluation for the storm observation jobs."""
