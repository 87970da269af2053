"""Models trained on the shop's event and catalog data."""
