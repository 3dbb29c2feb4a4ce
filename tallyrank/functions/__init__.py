"""Column expressions shared by the jobs: title splitting, link-line parsing, league entries."""
