"""Structured Streaming versions of the crash jobs.

Crash files arrive in folders; each job reads them with a file stream
source, keeps its progress in a checkpoint folder (so a restart resumes where
it stopped without losing or re-applying input), and writes its result to a
table folder.  ``available_now=True`` processes everything present and stops,
which is how the jobs run as scheduled batches; otherwise they keep running
with a processing-time trigger.
"""
