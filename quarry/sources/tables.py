"""Declared schemas of the raw input tables and a reader that applies them.

Jobs read their inputs with these schemas instead of inferring them, so a
file whose columns drift fails at the scan instead of producing silently
different results. Only the columns a job selects are read: Parquet column
pruning and filter pushdown apply as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # listening service
    "listens": _schema(
        ("user", _S), ("track", _S), ("local", _L), ("radio", _L), ("skip", _L),
        ("day", T.DateType()), ("logged_at", _TS), ("file", _S),
    ),
    "tracks": _schema(
        ("track_id", _S), ("title", _S), ("duration_s", _I), ("artist_id", _S),
        ("artist_name", _S),
    ),
    "members": _schema(
        ("change_id", _L), ("user_id", _S), ("op", _S), ("mail", _S),
        ("birth_year", _I), ("genres", T.MapType(_S, _I)), ("changed_at", _TS),
    ),
    "favorites": _schema(("user_id", _S), ("track_id", _S), ("added_at", _TS)),
    "plays": _schema(
        ("user_id", _S), ("track_id", _S), ("start_ms", _L), ("end_ms", _L),
        ("received_at", _TS),
    ),
    # retail chain
    "receipts": _schema(
        ("sale_id", _L), ("sold_at", _TS), ("store_id", _S), ("client_id", _S),
        ("product_id", _L), ("price", _L),
    ),
    "products": _schema(
        ("product_id", _L), ("name", _S), ("list_price", _D), ("category_id", _L),
    ),
    "categories": _schema(("category_id", _L), ("label", _S)),
    # search front end
    "search_log": _schema(("file", _S), ("line_no", _L), ("line", _S)),
    # vehicle registry
    "registrations": _schema(
        ("plate", _S), ("first_year", _I), ("status", _S), ("model_id", _S),
        ("owners", T.MapType(_I, _S)),
    ),
    "models": _schema(
        ("model_id", _S), ("make", _S), ("model", _S), ("release_year", _I),
    ),
    "sightings": _schema(
        ("ts_ms", _L), ("plate", _S), ("x", _L), ("y", _L), ("received_at", _TS),
    ),
    # general tables: events, vectors, documents, customers and orders
    "events": _schema(
        ("event_id", _L), ("ts", _TS), ("user_id", _L), ("event_type", _S),
        ("value", _D), ("props", _S),
    ),
    "embeddings": _schema(
        ("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I),
    ),
    "documents": _schema(
        ("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L),
    ),
    "customer": _schema(
        ("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D),
        ("c_mktsegment", _S),
    ),
    "orders": _schema(
        ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S),
        ("o_totalprice", _D), ("o_orderdate", _TS), ("o_orderpriority", _S),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
