"""Streaming jobs that update stored tables as rows arrive.

Rows can arrive months late and must still be included, so these jobs set no watermark. Each job
converges to the same result as its batch equivalent, regardless of arrival order and micro-batch
boundaries.
"""
