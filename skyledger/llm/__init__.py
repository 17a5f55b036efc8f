"""Operators that prepare text corpora for training language models.

Document operators take a DataFrame with ``doc_id`` (long) and ``text`` (string). The rest of the
library does not depend on this package.
"""
