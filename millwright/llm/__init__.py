"""Text corpus preparation for language-model training: filter, deduplicate, scan and tokenize.

Operators take a DataFrame with a string ``text`` column and, where rows need an identifier, an
integer ``doc_id``. Text is never truncated, and null text is treated as empty. Operators that add
columns preserve the existing ones, but overwrite any with the same name as a new column.
"""
