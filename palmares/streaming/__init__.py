"""Streaming versions of the load and ranking jobs, updated incrementally as files arrive.

Late data is always processed, however late, so no stream sets a watermark. Each micro-batch
commits all its tables atomically with its batch ID, which gives every stream exactly-once
semantics across restarts.
"""
