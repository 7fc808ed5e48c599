"""Helpers for running operators keyed by ``sample_id`` per library, which is a sample within a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellmill.operators.demux import LIBRARY_KEY


def pack_library_key(df: DataFrame) -> DataFrame:
    """Pack ``run_id`` into a ``sample_id`` struct, so that same-named samples from different runs stay distinct."""
    return df.withColumn("sample_id", F.struct(*LIBRARY_KEY)).drop("run_id")


def get_library_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a library after ``unpack_library_key`` and partition its files."""
    sample_id_type = df.schema["sample_id"].dataType
    return (
        sample_id_type.names
        if isinstance(sample_id_type, StructType)
        else ["sample_id"]
    )


def unpack_library_key(df: DataFrame) -> DataFrame:
    """Undo ``pack_library_key``. Return ``df`` unchanged if ``sample_id`` is not a struct."""
    if not isinstance(df.schema["sample_id"].dataType, StructType):
        return df
    return df.select(
        *("sample_id.*" if column == "sample_id" else column for column in df.columns)
    )
