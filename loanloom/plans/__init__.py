"""Batch jobs for lending data, composed from the operators."""
