"""Text corpus preparation for LLM training: cleaning, search, tokenization and packing.

Operators take and return DataFrames; ``jobs`` runs each one on a directory of tables. An operator
reads only the specified columns. When it passes other input columns through, an output column
overwrites any input column of the same name. No other name collisions are possible.
"""
