"""Reports on migration progress, failures, and the source catalog and storage."""
