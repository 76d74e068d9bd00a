"""Query plans for specimens, their aliquot vials, and vial receipts at the central store."""
