"""Text corpus preparation for language-model training: cleaning, deduplication, tokenisation, packing and sharding.

Unless documented otherwise, operators take a DataFrame with `doc_id` and `text` and read no other columns.
Nothing else in the library depends on this package.
"""
