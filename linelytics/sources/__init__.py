"""Readers for the plant's input tables and storage for job output."""
