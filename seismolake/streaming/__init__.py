"""Structured Streaming jobs.

Each stream stores its checkpoint and tables under one ``home`` folder and resumes from there on
restart. Late data is never dropped, so results do not depend on micro-batch boundaries.
"""
