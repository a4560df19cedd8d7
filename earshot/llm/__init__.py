"""Preparing text corpora for training language models: deduplicate, filter, mix and shard them.

Documents are DataFrames with the columns ``doc_id`` (an integer) and ``text``. A *word* is a run of
characters between ASCII white space, and a null text counts as an empty one. Operators read only
the columns that they name, so further columns cannot clash with their own. An empty table gives an
empty result. Intermediate tables go to the session's shared folder and survive lost executors.
"""
