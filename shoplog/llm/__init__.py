"""Preparing text corpora for language-model training.

Every operator takes a DataFrame of documents with at least ``doc_id`` and
``text`` and reads nothing else unless its docstring says so; further columns,
whatever their names, do no harm."""
