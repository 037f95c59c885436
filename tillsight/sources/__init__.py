"""Readers and writers for invoice data: input tables, CSV files and other source schemas."""
