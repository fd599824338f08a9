"""Deduplication, top-k and ranking operators that avoid sorting a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, log1p

from lendmark.functions import ColumnOrName
from lendmark.scaling import order_keys_for_sort, join_summary

# Maximum rows per key that may be ranked in a single window partition.
MAX_WINDOW_ROWS = 100_000

# Large keys are split into logarithmic amount bands with a relative width of about 1/this.
BANDS_PER_E_FOLD = 32


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per key, numbered from 1 in ``rank_col``.

    Catalyst plans the filter as a group limit on both sides of the shuffle, so each map task sends
    at most ``k`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*order_keys_for_sort(keys)).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the latest row according to ``recency_cols``."""
    newest_first = [desc(name) for name in recency_cols]
    return top_per_key(df, keys, newest_first, 1, "recency_rank").drop("recency_rank")


def top_overall(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_col: str
) -> DataFrame:
    """Return the global top ``k`` rows, numbered from 1; the global window sees only those rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn(rank_col, row_number)


def with_amount_rank(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    rank_col: str,
    max_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add each row's rank by descending amount within its key, and the key's ``total``.

    Ties share a rank, as in SQL ``RANK``. Keys must be non-null and amounts non-negative. Rows per
    key are counted first, so ``df`` is read more than once: a plain window is used only if no key
    has more than ``max_rows`` rows.
    """
    if not df.groupBy(*keys).count().filter(col("count") > max_rows).isEmpty():
        return _rank_in_bands(df, keys, amount_col, rank_col)
    key_window = Window.partitionBy(*keys)
    rank = F.rank().over(key_window.orderBy(desc(amount_col))).cast("bigint")
    return df.withColumns({rank_col: rank, "total": F.sum(amount_col).over(key_window)})


def _rank_in_bands(
    df: DataFrame, keys: Sequence[str], amount_col: str, rank_col: str
) -> DataFrame:
    """Rank rows by amount within keys of any size.

    Rows are first counted per distinct amount. The distinct amounts are then ranked within narrow
    logarithmic bands and offset by the number of rows in higher bands, which is computed from the
    band counts (at most a few thousand per key).
    """
    amount_counts = df.groupBy(*keys, amount_col).agg(count("*").alias("tied"))
    amount_counts = amount_counts.withColumn(
        "band", floor(log1p(amount_col) * BANDS_PER_E_FOLD)
    )

    key_window = Window.partitionBy(*keys)
    bands = amount_counts.groupBy(*keys, "band").agg(
        F.sum("tied").alias("members"),
        F.sum(col(amount_col) * col("tied")).alias("subtotal"),
    )
    band_offset = F.sum("members").over(key_window.orderBy(desc("band"))) - col(
        "members"
    )
    bands = bands.withColumns(
        {"above": band_offset, "total": F.sum("subtotal").over(key_window)}
    )

    band_window = Window.partitionBy(*keys, "band").orderBy(desc(amount_col))
    preceding_count = col("above") + F.sum("tied").over(band_window) - col("tied")
    ranks = amount_counts.join(bands, [*keys, "band"])
    ranks = ranks.select(
        *keys, amount_col, (preceding_count + 1).alias(rank_col), "total"
    )
    return join_summary(df, ranks, [*keys, amount_col])
