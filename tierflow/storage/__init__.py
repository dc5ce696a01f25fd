"""Storage layer: Parquet tables that support safe streaming writes, and scratch space."""
