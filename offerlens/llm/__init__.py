"""Corpus preprocessing for language-model training: filtering, deduplication, tokenization and archiving.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* Null text is treated as empty, invalid UTF-8 is replaced with U+FFFD, and text is never truncated.
* Each row is a separate document, even if it has a null id or a duplicate id or content.
* Extra columns are ignored regardless of name, and filters pass them through unchanged.
* Empty input produces an empty result with the usual schema.
"""
