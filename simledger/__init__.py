"""Load, audit, price and analyse mobile-data usage with Spark."""
