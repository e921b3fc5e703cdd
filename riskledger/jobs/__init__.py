"""Batch jobs that run query plans end to end and write the results."""
