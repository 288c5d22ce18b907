"""Readers of landed corpus lines and sequence files; readers and writers of stage text files."""
