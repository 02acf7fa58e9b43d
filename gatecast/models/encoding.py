"""Category indexing and feature vector assembly with ``pyspark.ml`` stages."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    sequence,
    size,
    unwrap_udt,
    when,
)

from gatecast.models.features import Features
from gatecast.operators.frames import (
    all_not_null,
    collect_bounded,
    create_local_df,
    name_at_position,
    stack,
)
from gatecast.operators.ranks import with_row_numbers

FEATURES_COL = "features"

# Default limit on the categories stored in a model. Use `models.wide` for higher cardinality.
MAX_CATEGORIES = 500_000

Vocabularies = Mapping[str, Sequence[str]]


def mask_categories_after_null(columns: Sequence[str]) -> dict[str, Column]:
    """Cast each column to string, setting it to null in rows where an earlier column is null."""
    return {
        column: when(all_not_null(columns[:position]), col(column).cast("string"))
        for position, column in enumerate(columns)
    }


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (``n_train``) per column (``role``) and category (``code``) in a single scan."""
    categories_df = df.select(
        stack(mask_categories_after_null(columns).values(), "role", "code")
    ).dropna()
    counts_df = categories_df.groupBy("role", "code").agg(count("*").alias("n_train"))
    return counts_df.withColumn("role", name_at_position("role", columns))


def assign_category_indexes(counts_df: DataFrame) -> DataFrame:
    """Add a zero-based ``code_index`` per column, ordered by descending count, then by category."""
    indexed_df = with_row_numbers(
        counts_df, ["role"], [desc("n_train"), asc("code")], "code_index"
    )
    return indexed_df.select("role", "code", col("code_index").cast("int"), "n_train")


def collect_vocabularies(
    counts_df: DataFrame, columns: Sequence[str], max_categories: int = MAX_CATEGORIES
) -> Vocabularies:
    """Collect vocabularies from counts or a stored index, in ``assign_category_indexes`` order."""
    sort_keys = [("n_train", "descending"), ("code", "ascending")]
    vocabularies: dict[str, list[str]] = {column: [] for column in columns}
    for row in (
        collect_bounded(counts_df, max_categories).sort_by(sort_keys).to_pylist()
    ):
        vocabularies[row["role"]].append(row["code"])
    return vocabularies


def fit_vocabularies(
    df: DataFrame, features: Features, max_categories: int = MAX_CATEGORIES
) -> Vocabularies:
    """Build vocabularies from all labelled rows, including those missing a numeric feature."""
    if not features.categorical:
        return {}
    counts_df = count_categories(df.filter(features.labelled()), features.categorical)
    return collect_vocabularies(counts_df, features.categorical, max_categories)


def add_category_indexes(df: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Add ``<column>_index`` using broadcast joins.

    The indexes match ``build_index_stages``, but rows with an unseen category get a null index.
    """
    for column, categories in vocabularies.items():
        schema = f"`{column}_index` int, _code string"
        index_df = broadcast(
            create_local_df(df.sparkSession, enumerate(categories), schema)
        )
        df = df.join(index_df, col(column).cast("string") == col("_code"), "left")
        df = df.drop("_code")
    return df


def build_index_stages(vocabularies: Vocabularies) -> list[Transformer]:
    """Build stages that add ``<column>_index`` and drop rows with a null or unseen category."""
    # MLlib rejects empty names and empty label lists, so labels are `<column>=<category>`
    # and an empty vocabulary gets a placeholder.
    terms_sql = ", ".join(
        f"concat('{column}=', `{column}`) AS `{column}_term`" for column in vocabularies
    )
    indexers = [
        StringIndexerModel.from_labels(
            [f"{column}={category}" for category in categories] or ["none"],
            f"{column}_term",
            f"{column}_index",
            handleInvalid="skip",
        )
        for column, categories in vocabularies.items()
    ]
    return [SQLTransformer(statement=f"SELECT *, {terms_sql} FROM __THIS__"), *indexers]


def build_one_hot_stages(vocabularies: Vocabularies) -> list:
    """Build the index stages and an encoder that adds ``<column>_vector``, one slot per category."""
    encoder = OneHotEncoder(
        inputCols=[f"{column}_index" for column in vocabularies],
        outputCols=[f"{column}_vector" for column in vocabularies],
        dropLast=False,
    )
    return [*build_index_stages(vocabularies), encoder]


def build_feature_stages(features: Features, vocabularies: Vocabularies) -> list:
    """Build stages that assemble the feature vector, one-hot slots first, and drop invalid rows."""
    input_cols = [*(f"{column}_vector" for column in vocabularies), *features.numeric]
    assembler = VectorAssembler(
        inputCols=input_cols, outputCol=FEATURES_COL, handleInvalid="skip"
    )
    return [*(build_one_hot_stages(vocabularies) if vocabularies else []), assembler]


def fit_encoder(
    df: DataFrame, features: Features, vocabularies: Vocabularies | None = None
) -> PipelineModel:
    """Fit the ``build_feature_stages`` pipeline, learning vocabularies from ``df`` if not given."""
    vocabularies = (
        fit_vocabularies(df, features) if vocabularies is None else vocabularies
    )
    return Pipeline(stages=build_feature_stages(features, vocabularies)).fit(df)


def vector_size(vector_col: str) -> Column:
    vector_struct = unwrap_udt(vector_col)
    return coalesce(vector_struct["size"], size(vector_struct["values"]))


def non_zero_entries(vector_col: str) -> Column:
    """Return a vector's non-zero entries as an array of ``(slot, amount)``, without densifying."""
    vector_struct = unwrap_udt(vector_col)
    indices = coalesce(
        vector_struct["indices"], sequence(lit(0), size(vector_struct["values"]) - 1)
    )
    entries = arrays_zip(indices.alias("slot"), vector_struct["values"].alias("amount"))
    return F.filter(entries, lambda entry: entry["amount"] != 0)
