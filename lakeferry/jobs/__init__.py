"""Migration jobs. Each modifies storage or a catalog and is safe to rerun after an interruption."""
