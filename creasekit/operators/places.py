"""The place of a stored row: its file and its position in that file.

A place is a small, unique handle for a heavy row. Work that only needs to
decide something about rows (which is current, which number it gets) runs on
light columns and the place; the decision then meets the heavy row where it lies.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasekit.session import run_folder
from creasekit.sources.layers import write_table

PLACE = "row_place"


def with_place(df: DataFrame) -> DataFrame:
    """Add ``row_place`` to the rows of a stored table, unless they have it.

    Rows that do not come from files are stored first. Pass tables, not
    results of joins or generators, whose rows share the place of their source.
    """
    if PLACE in df.columns:
        return df
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return df.withColumn(PLACE, place)
    except AnalysisException:
        return write_table(df, run_folder(df.sparkSession, "rows"), "rows").withColumn(PLACE, place)
