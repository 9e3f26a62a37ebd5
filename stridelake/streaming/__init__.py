"""Structured Streaming jobs.

Each job takes a source, a store and a checkpoint, resumes from the checkpoint on restart, and handles replayed
micro-batches idempotently. ``queries`` runs the jobs to completion over a directory of exported tables.
"""
