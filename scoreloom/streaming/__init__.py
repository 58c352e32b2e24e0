"""Structured Streaming jobs that update stored tables as downloads arrive.

Corrections can arrive days late and out of order, so the jobs use no watermarks and never drop
late data. Results depend only on the data received, not on arrival order, batching or restarts.
"""
