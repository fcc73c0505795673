"""Operators that prepare text corpora for language-model training: secret and personal-data
scans, chat formatting, benchmark decontamination, similarity joins, subword encoding, URL
filters, quality rules and classifiers, and main-text extraction from web pages.

Each module holds one operator with its own interface; :mod:`diaspark.llm.queries` applies
them to whole tables. Nothing else in the library imports this subpackage."""
