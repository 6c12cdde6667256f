"""Structured Streaming jobs that keep stored tables up to date.

No job sets a watermark, because rows can arrive months late and must still be counted. Each job's
result is therefore independent of input order and micro-batch boundaries.
"""
