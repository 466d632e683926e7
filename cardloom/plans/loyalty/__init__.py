"""Card loyalty score prediction."""
