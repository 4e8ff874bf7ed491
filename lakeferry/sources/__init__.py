"""Readers and writers for catalogs, manifests, logs and file trees."""
