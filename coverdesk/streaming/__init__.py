"""Structured Streaming jobs that update tables incrementally.

Data can arrive weeks late and is often duplicated, yet reports must count every record exactly
once. The jobs therefore use no watermarks, and results are independent of input order and batching.
Without a watermark Spark could never evict from its state store, so state is kept in tables instead.
"""
