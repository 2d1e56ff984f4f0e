"""Input tables, their schemas, and published output tables."""
