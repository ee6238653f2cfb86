"""Reading and writing the service's tables."""
