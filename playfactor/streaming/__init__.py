"""Fault-tolerant Structured Streaming operators that can be stopped and restarted at any point."""
