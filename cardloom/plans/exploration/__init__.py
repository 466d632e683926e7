"""Distributions and correlations of purchase amounts and card features."""
