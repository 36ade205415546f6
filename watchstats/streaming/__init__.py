"""Structured Streaming jobs that keep stored tables up to date.

None of them uses a watermark. The totals are lifetime totals, and a watch that arrives two
years late still counts, so late data is never dropped.
"""
