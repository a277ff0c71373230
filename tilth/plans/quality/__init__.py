"""Data quality checks for the stored layers, the readings and the probes that send them."""
