"""The live run tracker: one row of metrics per machine and day, available before warehouse data arrives."""
