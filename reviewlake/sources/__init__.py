"""Readers and writers: delivered review files, layer tables and the run log."""
