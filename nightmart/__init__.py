"""A nightly star-schema warehouse for a health-consultation and content app, on PySpark."""

__version__ = "0.1.0"
