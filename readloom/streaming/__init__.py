"""Structured Streaming jobs that update tables incrementally as alignments arrive.

Arbitrarily late data must still be processed, so no job sets a watermark. Each job stores its tables and checkpoint
in one directory. When restarted on that directory, it resumes without losing or duplicating rows.
"""
