"""Configuration-driven exports: which sources to read, which document shape to build and where to publish."""
