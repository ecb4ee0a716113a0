"""Material traceability: supplier reel-to-pallet mapping, recalls, and basket numbering."""
