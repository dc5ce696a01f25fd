"""Data sources: CSV and JSON files in the landing zone, and recordings of earlier deliveries."""
