"""Structured Streaming versions of the batch jobs.

Rows may arrive days late and must still be processed, so no stream uses a watermark. The resulting
unbounded state is kept in each stream's output table rather than in the state store.
Every stream is returned as a configured writer; set a trigger or pass it to ``run_available_now``.
"""
