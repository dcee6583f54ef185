"""Readers of landed raw data and writers of job outputs."""
