"""Streaming jobs that track changes in a live workspace. Each resumes from its checkpoint."""
