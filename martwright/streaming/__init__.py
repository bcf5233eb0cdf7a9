"""Structured Streaming versions of the jobs.

Each call processes all available data, checkpoints and returns, so the next call resumes from there.
Late data is always accepted, so no query uses a watermark. Per-record state would therefore grow without
bound in a state store, so it is kept in the warehouse's bucketed tables instead.
"""
