"""Business and operational reports built on the data layers."""
