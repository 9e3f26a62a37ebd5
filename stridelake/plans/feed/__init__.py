"""Fetch, validate and store the daily activity feed."""
