"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a dedicated folder, and returns the started query. The
folder holds the job's checkpoint and tables; restarting with the same folder resumes the job with
no data loss or duplicates. With ``every=None`` a job processes the available data and then stops.

No job drops late readings, so none uses an event-time watermark, and windows and sessions are
never finalized. They are kept in date-partitioned tables rather than in the state store, and each
micro-batch appends only its changes.
"""
