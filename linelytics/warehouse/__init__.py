"""Ingest extracts from the warehouse system and stage them for the data marts."""
