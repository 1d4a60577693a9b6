"""General-purpose DataFrame operators: reports, fitted transformers and searches."""
