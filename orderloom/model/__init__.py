"""Table schemas, constraints and business constants for the marketplace."""
