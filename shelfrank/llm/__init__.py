"""Clean, deduplicate and pack a text corpus for training language models.

Nothing else in the library imports this subpackage. Its operators read ``doc_id`` and ``text`` and
ignore other columns, which avoids name collisions with output columns. Null text is treated as empty.
"""
