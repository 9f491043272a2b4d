"""Batch jobs that read their input, apply a plan and write the result."""
