"""Streaming jobs that incrementally update target tables as source files arrive.

Events can arrive weeks late and none may be dropped, which rules out watermarks, and without a
watermark Spark's state store would grow without bound. These jobs therefore keep their state in the
target tables. Each micro-batch appends its rows or partial aggregates, and the appends are
periodically compacted (see `append_and_compact`), so batch cost doesn't grow with table history.
"""
