"""Generic DataFrame operators; none of them knows the marketplace tables."""
