"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and tokenisation.

Operators that add columns preserve every input row, including duplicates. An output column replaces
an input column of the same name; all other columns pass through unchanged, regardless of their names.
"""
