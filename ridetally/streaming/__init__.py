"""Structured Streaming jobs that update tables incrementally as files arrive.

Each `start_...` function takes streaming DataFrames and an output folder, and its query can be
stopped and restarted at any point. None uses a watermark, because resent and late facts can arrive
years after their event date and must still be processed.
"""
