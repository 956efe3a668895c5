"""Structured Streaming jobs: file ingest, topic upserts and running reports.

Every sink is written per micro-batch into a folder named by the batch id,
so replaying a batch after a failure rewrites the same folder and never
duplicates rows.
"""
