"""Column expressions: line cleaning, JSON typing, key names, ratios, dates."""
