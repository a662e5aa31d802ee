"""Batch jobs over the shop's event tables, one function per job."""
