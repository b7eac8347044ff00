"""Inspecting the source files: numbering, searching and parsing their lines."""
