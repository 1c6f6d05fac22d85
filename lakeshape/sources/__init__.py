"""Readers for the raw inputs and the warehouse folder that jobs write to."""

from lakeshape.sources.files import read_delimited_lines, read_tsv, write_delimited_lines
from lakeshape.sources.lakehouse import Lakehouse
from lakeshape.sources.tables import read_table

__all__ = ["Lakehouse", "read_delimited_lines", "read_table", "read_tsv", "write_delimited_lines"]
