"""Operators that prepare text corpora for training language models. ``README.md`` in this folder lists them."""
