"""Training data preparation for language models: extraction, filtering, deduplication and encoding.

Most operators take *documents*: an integer ``doc_id``, a ``text`` column and any extra columns. They share
the following conventions, and each documents any additional ones:

* Null text is treated as empty, and long texts are never truncated.
* Ids may be null or duplicated. Each input row produces one result row, and identical rows give identical results.
* Empty input produces an empty result with the expected schema.
* Extra columns are ignored regardless of name; operators that filter or rewrite documents pass them through.
"""
