"""DataFrame helpers shared by several operators. All transformations run in the JVM, without Python UDFs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators.joins import Lookup
from furrow.sources.files import materialize

MAX_STRATA = 256

_UNIFORM_RESOLUTION = 1 << 53


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Expand the struct ``fields`` into top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, fields)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a uniform value in [0, 1), so that retried tasks produce the same result."""
    return F.pmod(F.xxhash64(*cols), F.lit(_UNIFORM_RESOLUTION)) / _UNIFORM_RESOLUTION


def materialise_for_join(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to shared storage and add a broadcast hint if its measured size is small enough.

    Larger tables use a shuffle join. Materialising discards the upstream partitioning,
    which lets adaptive query execution split skewed keys on the other side of the join.
    """
    return broadcast_if_small(materialize(df))


def broadcast_if_small(materialised_df: DataFrame) -> DataFrame:
    return (
        F.broadcast(materialised_df)
        if Lookup(materialised_df).fits_broadcast()
        else materialised_df
    )


def bounded_sample(
    df: DataFrame, size: int, stratify_by: str | None = None, repetitive: bool = False
) -> DataFrame:
    """Sample at most ``size`` distinct rows by hash, either overall or per non-null value of ``stratify_by``.

    Each stratum is filtered to about twice ``size`` rows before the shuffle to limit
    shuffle volume. At most ``MAX_STRATA`` strata are supported.

    Set ``repetitive`` for heavily duplicated input, which would otherwise yield too few rows. The sampling
    rate is then based on an approximate distinct count, at the cost of scanning all columns.
    """
    if stratify_by is None:
        return bounded_sample(
            df.withColumn("stratum", F.lit(0)), size, "stratum", repetitive
        ).drop("stratum")
    count_expr = (
        F.approx_count_distinct(F.xxhash64(*df.columns)) if repetitive else F.count("*")
    )
    stratum_counts = (
        df.filter(F.isnotnull(stratify_by))
        .groupBy(stratify_by)
        .agg(count_expr)
        .limit(MAX_STRATA + 1)
        .collect()
    )
    if len(stratum_counts) > MAX_STRATA:
        raise ValueError(f"{stratify_by} has more than {MAX_STRATA} distinct values")
    if not stratum_counts:
        return df.limit(0)
    sample_rates = F.create_map(
        *(
            F.lit(item)
            for stratum, total in stratum_counts
            for item in (stratum, 2 * size / total)
        )
    )
    sample_key = deterministic_uniform(*df.columns)
    row_number = F.row_number().over(
        Window.partitionBy(stratify_by).orderBy(sample_key)
    )
    sampled_df = df.filter(sample_key < sample_rates[F.col(stratify_by)]).distinct()
    return (
        sampled_df.select("*", row_number.alias("place"))
        .filter(F.col("place") <= size)
        .drop("place")
    )


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key that distinguishes documents even with null or reused ids. Duplicate rows share a key."""
    return F.struct(
        column(id_col).cast("long").alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )
