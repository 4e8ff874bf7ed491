"""Migrate a lakehouse workspace (tables, their DDL and file trees) to new storage."""

__version__ = "0.1.0"
