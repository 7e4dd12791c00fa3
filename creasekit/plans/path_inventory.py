"""Every path that occurs in landed JSON files, whatever their shape."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creasekit.schemas import INFO, INNINGS, META
from creasekit.sources.landing import file_versions, parse_whole

ROOTS = T.StructType([T.StructField("meta", META), T.StructField("info", INFO), T.StructField("innings", INNINGS)])
_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
_ROW = "path string, json_type string, declared boolean, records long, occurrences long"


def _below(schema: T.DataType | None, key: str) -> T.DataType | None:
    """The declared type under a key; below a map every key is declared."""
    if isinstance(schema, T.MapType):
        return schema.valueType
    return schema[key].dataType if isinstance(schema, T.StructType) and key in schema.names else None


def record_paths(record: dict) -> Counter:
    """How often each (path, JSON type, whether declared) occurs in a record."""
    found: Counter = Counter()
    left = [(key, value, _below(ROOTS, key)) for key, value in record.items()]
    while left:
        path, value, schema = left.pop()
        found[path, _TYPES[type(value)], schema is not None] += 1
        if isinstance(value, dict):
            left += [(f"{path}.{key}", v, _below(schema, key)) for key, v in value.items()]
        elif isinstance(value, list):
            element = schema.elementType if isinstance(schema, T.ArrayType) else None
            left += [(f"{path}[]", v, element) for v in value]
    return found


def path_inventory(landing_rows: DataFrame) -> DataFrame:
    """One row per path and JSON type: records that have it, occurrences, and whether the document schema does.

    Repeated versions of a file count once, and bodies that aren't JSON are left out.
    Each task counts its own files first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records, occurrences = Counter(), Counter()
            for body in batch.column(0).to_pylist():
                value = json.loads(body)
                for record in value if isinstance(value, list) else [value]:
                    if isinstance(record, dict):
                        found = record_paths(record)
                        occurrences.update(found)
                        records.update(found.keys())
            rows = [(*key, records[key], n) for key, n in occurrences.items()]
            kinds = (pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                             [c.split()[0] for c in _ROW.split(", ")])

    bodies = file_versions(landing_rows).where(parse_whole(F.col("body")).isNotNull()).select("body")
    return bodies.mapInArrow(run, _ROW).groupBy("path", "json_type").agg(
        F.sum("records").alias("records"), F.sum("occurrences").alias("occurrences"), F.max("declared").alias("declared"))
