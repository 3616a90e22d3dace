"""Table usage, user access and query performance models, and their upstream datasets."""
