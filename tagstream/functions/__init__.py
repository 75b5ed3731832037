"""Column expressions shared by the jobs: tokens, authors, tweet entities."""
