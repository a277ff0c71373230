"""Soil and crop analytics on PySpark.

Probe readings and soil sample files flow through three layers of tables (bronze, silver, gold).
The dashboard, weather, advice, agronomy and data quality jobs are built on those layers.
"""
