"""Readers and writers for tables, stage directories, text files and scratch storage."""
