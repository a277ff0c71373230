"""Models trained on the readings and lab samples. Results are deterministic."""
