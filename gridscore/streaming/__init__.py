"""Structured Streaming jobs that keep survey-derived results current."""
