"""Models that impute missing catalog values."""
