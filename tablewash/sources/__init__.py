"""I/O for input tables, incoming CSV files, scratch space and published outputs."""
