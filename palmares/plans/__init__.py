"""The competition's business logic, implemented as DataFrame transformations.

Functions take ``db`` (the typed tables) and ``sheets`` (the raw sheets) as mappings from table name
to DataFrame. Pass a plain dict, or load one from a path with ``palmares.sources.tables.open_tables``.
"""
