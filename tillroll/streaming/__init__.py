"""Structured Streaming jobs. Results are independent of arrival order, micro-batch boundaries and restarts."""
