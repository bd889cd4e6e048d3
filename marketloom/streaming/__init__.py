"""Structured Streaming jobs that incrementally update tables as files arrive.

None of the jobs sets a watermark: historical data can be reloaded years after its event time, and
those late rows must not be dropped. Results are therefore independent of arrival order, batching
and restarts.
"""
