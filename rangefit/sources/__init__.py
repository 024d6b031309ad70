"""Sources and sinks: Parquet tables, headered TSV sheets, TSV delivery datasets."""

from rangefit.sources.tables import read_table, read_sheet_tsv

__all__ = ["read_table", "read_sheet_tsv"]
