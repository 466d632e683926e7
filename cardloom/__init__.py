"""Card-transaction analytics on Spark: cleaning, card features, profiling and loyalty models."""

__version__ = "0.1.0"
