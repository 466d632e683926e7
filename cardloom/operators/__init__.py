"""Reusable DataFrame operations, independent of card, purchase and merchant domain logic."""
