"""Structured Streaming jobs that maintain tables incrementally.

No job sets a watermark, because even a correction to a ten-year-old quote must be applied. The final
tables are independent of batch boundaries, batch order and restarts.
"""
