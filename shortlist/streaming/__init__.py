"""Structured Streaming jobs; each can be stopped and restarted at any point."""
