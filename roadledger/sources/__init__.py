"""Readers and writers for the table store, flat files, archives and the remote API."""
