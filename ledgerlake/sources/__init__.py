"""Readers and writers of the lake's feeds and tables."""
