"""Column expressions for names, paths, providers, statuses and table DDL."""
