"""Batch jobs that read inputs, compose operators and return or write a result."""
