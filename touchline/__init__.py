"""Multi-league football ratings, form, predictions and reports on Spark."""
