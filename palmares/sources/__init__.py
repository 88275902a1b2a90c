"""I/O for workbooks, table directories, published snapshots and shared scratch space."""
