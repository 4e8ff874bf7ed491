"""Plan what to migrate, in which order and what to skip, without modifying any data."""
