"""Structured Streaming jobs over tables that continuously receive new files.

Each job processes all available data and returns the table it maintains; with ``Pace(interval=...)`` it runs
continuously instead. When restarted with the same ``output``, it resumes from its checkpoint.

No job uses a watermark: records can be redelivered or arrive arbitrarily late, and none may be lost or duplicated.
"""
