"""Structured Streaming jobs.

Calls can arrive weeks late and must not be dropped, so these streams have no watermark. Each job
takes a stream or a directory and returns the started query. If `every` sets a trigger interval,
such as "1 minute", the query runs until stopped; otherwise it processes all available data and
terminates. A restarted job resumes where it left off.
"""
