"""Structured Streaming jobs whose results do not depend on micro-batch boundaries, arrival order or restarts."""
