"""Reusable DataFrame operators: contracts, curation, joins, features, quality, profiles, state."""
