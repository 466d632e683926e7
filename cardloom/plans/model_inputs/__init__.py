"""Labels, splits, class balancing and feature preprocessing for models."""
