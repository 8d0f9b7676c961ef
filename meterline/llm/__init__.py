"""Operators that prepare text corpora for language-model training: filters, near-duplicate
search, source mixing, chat formatting and sequence packing, each a Spark job over whole tables."""
