"""Text preprocessing for language model training. Nothing else in the library imports this package.

Operators take a DataFrame with a string column ``text``. Cross-document operators also require an
integer ``doc_id``. A *word* is a sequence of characters other than ASCII whitespace.

Operators that add columns overwrite input columns with the same names as their outputs and preserve all
other columns, regardless of name.
"""
