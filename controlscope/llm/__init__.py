"""Spark jobs that prepare text corpora for language-model training.

Nothing else in the package imports this subpackage. Each module holds one
operator with its own DataFrame interface; ``queries`` applies them to the
tables ``documents``, ``labels`` and ``pages``.
"""
