"""Skew-tolerant DataFrame transformations, independent of the application's data model."""
