"""Readers and writers: raw feeds, CSV exchange files and result tables."""
