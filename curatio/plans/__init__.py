"""The retail jobs built from the operators."""
