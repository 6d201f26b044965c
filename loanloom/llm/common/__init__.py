"""Shared operator utilities for ragged arrays, tokenisation, hashing and Spark."""
