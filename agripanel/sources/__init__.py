"""Readers and writers: saved tables, report rows and HTML price pages."""
