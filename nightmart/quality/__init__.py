"""Data quality checks that report source issues and data the daily job would silently drop."""
