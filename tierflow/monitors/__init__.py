"""Streaming jobs that monitor bronze payments and write their results to tables.

Each job takes a lakehouse and a trigger, and resumes from its last checkpoint.
"""
