"""DataFrame operations shared by the jobs, plans and reports."""
