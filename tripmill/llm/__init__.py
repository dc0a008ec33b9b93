"""Training corpus preparation: filtering, deduplication, scanning, source mixing and tokenized output.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text`` column. A *word* is a sequence
of characters delimited by ASCII whitespace, and null text is treated as an empty string. Nothing else in
the library depends on this package.
"""
