"""Readers: stored tables and folders of text files to typed DataFrames."""
