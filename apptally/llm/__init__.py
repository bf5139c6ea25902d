"""Text preprocessing operators for language model training.

The input is `documents`, a table with a numeric `doc_id` column and a `text` column. Nothing else
in the library depends on this package.
"""
