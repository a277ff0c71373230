"""Crop and soil analytics derived from sensor readings."""
