"""Sources and sinks: declared schemas, Parquet tables, CSV, JDBC and a
committed-version table store."""

from marketlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from marketlens.sources.tables import SchemaMismatch, Tables, load_tables, read_table

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "SchemaMismatch", "Tables", "load_tables", "read_table"]
