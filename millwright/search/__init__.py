"""Keyword and semantic search over manuals, field notes, bulletins and spare parts."""
