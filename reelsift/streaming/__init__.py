"""Structured Streaming jobs. Each writes its results to tables in its output directory.

By default, a job processes all available files, stops, and returns its current result. Rerunning
it with the same output directory resumes where it left off. Set ``every`` to a trigger interval,
such as '1 minute', to keep it running.

Late data is never dropped, which rules out watermarks, and without them Spark's state store would
grow without bound. Each micro-batch is therefore merged into stored tables instead, reading only
the days that it affects.
"""
