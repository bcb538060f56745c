"""Models that are trained on the core tables, saved, and reloaded for scoring."""
