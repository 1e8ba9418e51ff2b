"""DataFrame operators: tax, billing, numbering, changes, evidence, reports and analytics."""
