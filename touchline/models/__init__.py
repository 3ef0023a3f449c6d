"""Training, scoring and evaluation of the match and player models."""
