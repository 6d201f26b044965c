"""Classifier training with MLlib, and feature subset evaluation and search."""
