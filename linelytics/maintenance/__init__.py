"""Predictive maintenance: breakdown risk from running hours, heat and vibration."""
