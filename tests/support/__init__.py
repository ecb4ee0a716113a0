"""Shared test data builders, comparison helpers and pure-Python reference implementations."""
