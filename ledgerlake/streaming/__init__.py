"""Structured Streaming jobs over arriving transactions and landing files."""
