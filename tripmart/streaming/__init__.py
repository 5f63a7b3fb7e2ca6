"""Structured Streaming versions of the batch jobs.

Trips can arrive weeks late and must not be dropped, so a watermark cannot bound the state store. These
jobs keep their state in the stored tables instead, and process each micro-batch idempotently so that
it is safe to replay after a failure.
"""
