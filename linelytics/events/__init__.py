"""Derive batches, splices, stops, breakdowns and corrected counters from the machine state log."""
