"""Reading raw feeds and line tables; writing and reading the curated lake."""
