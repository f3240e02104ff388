"""Structured Streaming jobs over the grade submission feed."""
