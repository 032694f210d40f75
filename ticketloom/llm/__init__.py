"""Prepare text corpora for language model training: cleaning, deduplication, scoring and packing.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Reporting operators ignore all other columns. Filtering operators pass them through unchanged
regardless of name, except ``n_chars``, which is updated when the text is shortened.
Nothing else in ticketloom depends on this package.
"""
