"""Queries over the CDC log: state reconstruction, version history and log health checks."""
