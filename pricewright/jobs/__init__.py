"""Batch jobs that validate inputs, run operators, write results and report metrics."""
