"""Text preprocessing for language model training. The rest of the library does not depend on it.

Operators take document DataFrames with a ``text`` column, plus an integer ``doc_id`` when the
output references documents. See this package's ``README.md`` for the list of operators;
``queries`` runs each one against a data directory.
"""
