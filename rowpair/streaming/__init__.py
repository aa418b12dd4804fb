"""Structured Streaming form of the pairing job."""
