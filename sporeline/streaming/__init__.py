"""Structured Streaming jobs over the prediction log and labelled records."""
