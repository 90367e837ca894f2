"""Structured Streaming forms of the line intake and the reward rules."""
