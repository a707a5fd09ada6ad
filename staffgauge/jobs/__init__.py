"""Batch jobs that run the plans and write the results."""
