"""Structured Streaming jobs that incrementally update result tables as files arrive.

Each job reads ``<source>/<table>.parquet``, either a single file or a landing folder, and commits
to the books in ``target``. Without a target it does a trial run into a new scratch folder. When
restarted with the same target, it resumes from its checkpoint.

Rows can arrive weeks late and must still be counted, so no watermarks are used. Results do not
depend on arrival order, batch size or restarts.
"""
