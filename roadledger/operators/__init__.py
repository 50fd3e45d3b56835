"""Reusable DataFrame transformations, parameterized by keys, sort orders and conditions."""
