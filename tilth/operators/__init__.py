"""Reusable DataFrame operators for building jobs.

They are designed for skewed data: a single farm, crop, cell or id may account for a large share of all rows.
"""
