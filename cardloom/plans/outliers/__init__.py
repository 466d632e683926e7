"""Detection of outliers: the rare cards with an extremely low loyalty score."""
