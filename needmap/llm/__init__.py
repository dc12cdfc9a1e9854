"""Text corpus preparation for language-model training: deduplication, filtering, tokenization, packing and search.

Documents have an integer ``doc_id`` column and a ``text`` column. Unless an operator documents otherwise, null text is
treated as empty, empty input produces empty output, and other columns pass through unchanged, except that an output
column replaces any input column with the same name. No other part of needmap depends on this package.
"""
