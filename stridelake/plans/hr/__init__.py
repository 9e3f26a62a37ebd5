"""Loading, updates, audits and erasure for the employee table and its lookup tables."""
