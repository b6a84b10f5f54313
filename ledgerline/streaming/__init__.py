"""Structured Streaming jobs over arriving transactions, and the keyed table they merge into."""
