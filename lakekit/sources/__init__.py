"""Reading and writing tables and landing files."""

from lakekit.sources.tables import read_table, table_path
