"""Batch jobs and reports, with one package per domain.

In each package, ``queries`` runs them on a directory of exported tables, and the ``.sql`` files specify
their expected output.
"""
