"""Reading and writing the rental tables."""

from staylens.sources.tables import read_table, shared_dir

__all__ = ["read_table", "shared_dir"]
