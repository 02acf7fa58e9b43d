"""Structured Streaming jobs over the live feeds. All jobs resume from their checkpoints."""
