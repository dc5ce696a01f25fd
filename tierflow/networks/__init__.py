"""Graph analytics on accounts linked by transfers and customers linked by shared attributes."""
