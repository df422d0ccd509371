"""Structured Streaming jobs over file-based feeds.

None of these jobs sets a watermark: records can arrive weeks late, and a single far-future
timestamp would advance the watermark past every open window.
"""
