"""Individual steps of the daily job, each runnable on its own against a full source.

Use them to trace a warehouse value back to its source rows: each step calls the same code as the
dimension or fact that it belongs to, and returns the intermediate result.
"""
