"""Declared schemas of the fact table, the marts and the podcast tables."""

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
    "double": T.DoubleType(),
}


def _struct(spec: str) -> T.StructType:
    """A nullable struct from a 'name type, name type' list of simple types."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Fact table as loaded from workbooks (one row per workbook line).
SALES = _struct(
    "source_file string, sheet_row bigint, brand_id bigint, brand string, "
    "line_id bigint, line string, sale_date date, qty bigint"
)

# The same rows with the time of the load that appended them.
SALES_LOADED = _struct(
    "source_file string, sheet_row bigint, brand_id bigint, brand string, "
    "line_id bigint, line string, sale_date date, qty bigint, loaded_at timestamp"
)

# The four marts, in the column order of their tables.
SALES_BY_MONTH = _struct("id bigint, qty bigint, sale_month bigint, sale_year bigint")
SALES_BY_LINE_BRAND = _struct(
    "id bigint, line_id bigint, line string, brand_id bigint, brand string, qty bigint"
)
SALES_BY_BRAND_MONTH = _struct(
    "id bigint, brand_id bigint, brand string, sale_month bigint, sale_year bigint, qty bigint"
)
SALES_BY_LINE_MONTH = _struct(
    "id bigint, line_id bigint, line string, sale_month bigint, sale_year bigint, qty bigint"
)

# All four marts stacked, with the mart name and NULL for absent columns.
STACKED_MARTS = _struct(
    "mart string, id bigint, line_id bigint, line string, brand_id bigint, brand string, "
    "sale_month bigint, sale_year bigint, qty bigint"
)

SHOWS = _struct("name string, description string, id string, total_episodes bigint")

EPISODES = _struct(
    "id string, name string, description string, release_date date, duration_ms bigint, "
    "language string, explicit boolean, type string"
)

EPISODE_COLUMNS = [f.name for f in EPISODES.fields]
SHOW_COLUMNS = [f.name for f in SHOWS.fields]

# Files that loads started on and committed.
LOAD_LOG = _struct("source_file string, committed boolean, logged_at timestamp")

# Workbook header of each fact column.
SALES_HEADERS = {
    "brand_id": "ID_MARCA",
    "brand": "MARCA",
    "line_id": "ID_LINHA",
    "line": "LINHA",
    "sale_date": "DATA_VENDA",
    "qty": "QTD_VENDA",
}

# Binary file listing, as produced by the binaryFile source.
FILE_LISTING = _struct(
    "path string, modification_time timestamp, length bigint, content binary"
)
