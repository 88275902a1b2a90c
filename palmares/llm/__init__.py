"""Text corpus preparation for language model training.

``palmares.llm.jobs`` contains the entry points, which take a session and a directory of tables.
Each operator has its own module and works on plain DataFrames. Unless documented otherwise, an
operator passes other input columns through, overwrites any that share a name with one of its
output columns, and returns an empty result for empty input.

Nothing else in the library imports this package.
"""
