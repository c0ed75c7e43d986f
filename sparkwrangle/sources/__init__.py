"""Readers and writers for tables, text records, workbooks, images and audio."""
