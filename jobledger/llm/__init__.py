"""Prepare a text corpus for language model training: filter, deduplicate, mix and tokenise.

Documents are DataFrames with an integer `doc_id` column and a string `text` column. Unless
documented otherwise, all operators follow these conventions:

- Null text is treated as empty, and text is never truncated.
- Extra columns never affect the result, regardless of name. Operators that return documents pass
  them through; other operators ignore them.
- Cross-row operators require ids. They drop rows with a null id and deduplicate rows that share
  an id (see `frames.deduplicate_by_id`). Row-wise operators return a result for every input
  row.
- Empty input produces an empty result with the usual schema.
"""
