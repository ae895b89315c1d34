"""Operators that prepare text for language-model training.

Deduplication, quality and toxicity scoring, page text extraction, tokenising, chat
formatting, packing and exact search. Nothing else in the library imports this package.
"""
