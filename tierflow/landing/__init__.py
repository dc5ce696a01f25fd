"""Inspect landing folders before ingestion, and load feeds other than the four payment feeds."""
