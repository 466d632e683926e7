"""Cleaning and joining of merchant and purchase data."""
