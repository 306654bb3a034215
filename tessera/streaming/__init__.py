"""Structured Streaming jobs over readings arriving as files in a landing folder.

Each job keeps its progress and state in a checkpoint folder, so it can be
stopped and restarted at any point without losing or doubling rows. Repeated
deliveries are identical rows, so they carry the same arrival time; a watermark
on that time bounds the deduplication state instead of remembering every id.
"""
