"""Document keys and helpers for joining per-document results back to the source rows."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, struct

from gatecast.llm.columns import null_to_empty

# Composite key: the document id, plus a text checksum to disambiguate duplicate ids.
DOC_KEY_COLUMNS = ("doc_id", "tie")


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select only ``DOC_KEY_COLUMNS`` and non-null text, to avoid column name collisions."""
    text = null_to_empty("text")
    return docs.select("doc_id", crc32(text).alias("tie"), text.alias("text"))


def unique_column_name(prefix: str) -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex}"


def join_doc_attributes(
    docs: DataFrame,
    attributes: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Join ``attributes`` to ``docs`` and add the columns returned by ``build_columns``.

    ``attributes`` must be unique on ``DOC_KEY_COLUMNS``. ``build_columns`` receives the matching
    row as a struct, which is null for unmatched documents in a left join.
    """
    temp_name = unique_column_name("facts")
    attrs = col(temp_name)
    condition = col("doc_id").eqNullSafe(attrs.doc_id) & (
        crc32(null_to_empty("text")) == attrs.tie
    )
    joined = docs.join(attributes.select(struct("*").alias(temp_name)), condition, how)
    return joined.withColumns(dict(build_columns(attrs))).drop(temp_name)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and expand its fields into top-level columns."""
    temp_name = unique_column_name("fields")
    with_struct = docs.withColumn(temp_name, struct_col)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)
