"""Text corpus preparation for language model training: cleaning, deduplication, mixing and export.

Operators take DataFrames and read only the columns they document, so extra columns never cause name collisions.
Operators that filter or repeat documents pass extra columns through, and all others drop them.
NULL text is treated as an empty string unless an operator states otherwise, and empty input produces empty
output. A *word* is a sequence of characters other than ASCII whitespace.

Nothing else in the library depends on this package. ``tidecast.llm.jobs`` runs each operator on a directory of tables.
"""
