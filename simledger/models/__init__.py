"""Models trained on usage data. Features are aggregates, and fitting and scoring run on Spark."""
