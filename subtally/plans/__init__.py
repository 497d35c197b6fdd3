"""Batch jobs that write output.

Each job takes ``source``, the directory containing the stored tables and feeds, and ``target``, the
directory it commits to.

* If both are the same directory, the tables are updated in place.
* If the target differs, it is initialised as a clone of the source. Later runs continue from the
  target's own tables and read only the feeds from the source.
* If no target is given, the job does a trial run in a new scratch directory.

Every job is idempotent and can be safely rerun after a failure or a success.
"""
