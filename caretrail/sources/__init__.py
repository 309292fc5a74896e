"""Readers and writers: bundle files, bulk exports, CSV reports and the catalog."""
