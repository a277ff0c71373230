"""Advice generation for farmers: recent plot history, prompt construction and model inference."""
