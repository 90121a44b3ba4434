"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- rows with a null or duplicate `doc_id` are processed like any other row;
- extra columns never affect the result, regardless of their names: reports omit them, and filters
  pass them through unchanged;
- empty input produces an empty result with the usual schema.

The rest of the library does not depend on this package.
"""

from zenithal.session import register_module_by_value

register_module_by_value(__name__)
