"""Eligibility and cost calculations for the commute bonus and extra leave days."""
