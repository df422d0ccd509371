"""Read staged feeds, and read and publish stored tables."""
