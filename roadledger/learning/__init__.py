"""Spark ML models that are trained on the stored records, saved to the store and loaded from it for scoring."""
