"""Efficiency, waste and downtime reports."""
