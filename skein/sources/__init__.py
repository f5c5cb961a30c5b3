"""Readers and writers: line tables, text files, key/value text and SequenceFiles."""
