"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless documented otherwise,
an operator returns one row per input row, preserving the input columns and adding its own. An
output column overwrites any input column of the same name. Empty input produces empty output.
Texts are always processed whole, so each text must fit in a task's memory.
"""
