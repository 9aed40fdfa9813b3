"""Text preprocessing for language-model training. Nothing else in the library depends on this subpackage.

The operators take DataFrames and ignore columns they do not use, so extra columns never cause
name collisions. ``queries`` applies each operator to a directory of tables.
"""
