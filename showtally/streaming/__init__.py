"""Structured Streaming jobs that update reports as files land.

Results do not depend on row arrival order, micro-batch boundaries or restarts. Screening start times can be weeks
in the future, so they cannot be used for watermarking. Only the day-close job has a watermark, on landing time,
and it is the only job that needs its files in that order.
"""
