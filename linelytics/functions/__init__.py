"""Scalar expression builders that take and return Spark SQL expression strings."""
