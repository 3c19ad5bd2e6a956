"""Structured Streaming jobs and the keyed merge they share with batch upserts."""
