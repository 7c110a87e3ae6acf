"""Reading raw records and storing derived tables."""
