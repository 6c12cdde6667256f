"""Operators that prepare a text corpus for training language models.

Document operators read the `doc_id` (long) and `text` columns. Unless documented otherwise:

* null text is treated as empty, and text is never truncated;
* every row is a separate document, even if it is a duplicate or its id is null;
* other columns are ignored regardless of name, and filters pass them through unchanged;
* an empty input produces an empty result.

Nothing else in the library imports this subpackage.
"""
