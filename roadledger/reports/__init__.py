"""Analytical reports on a store. Each returns a DataFrame without modifying the record tables."""
