"""Operators for preparing training text at scale: filtering, de-duplication, extraction, encoding.

Column functions (toxicity scores, main text, secret spans, token ids) work on any
text column.  Table functions (exact, line, passage and near-duplicate detection,
benchmark contamination, chat formatting) take DataFrames with named key and text
columns and read no other column, so further columns may have any name.
"""
