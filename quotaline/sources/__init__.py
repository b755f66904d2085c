"""Readers of the raw ERP extracts and of the file formats the reports exchange."""
