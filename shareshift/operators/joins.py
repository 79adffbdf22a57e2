"""Join helpers for nullable or heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from shareshift.scratch import materialize
from shareshift.session import SKEW_SETTINGS, apply_missing_settings

BROADCAST_SETTING = "spark.shareshift.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20
BYTES_PER_FIELD = 16
BYTES_PER_ARRAY_ELEMENT = 8
MAX_SALTS = 1024
SALTS_PER_PARTITION = 8
SAMPLED_ROWS_PER_PARTITION = 100
MAX_COLLECT_ROWS = 20_000

# The Bloom filter is stored as a table of 64-bit words; each key sets a few bits in a single word.
KEYS_PER_WORD = 4
BITS_PER_KEY = 4
BROADCAST_BYTES_PER_WORD = 64


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    listed: str | None = None,
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but with null-safe key equality.

    Unless one side is broadcast, both are reshuffled, which lets Spark split skewed partitions.
    ``listed`` optionally names one key that ``right`` stores as a non-empty array of matching values.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    predicates = [
        (
            _null_safe_contains_sql(key, alias)
            if key == listed
            else f"`{key}` <=> `{alias}`"
        )
        for key, alias in right_aliases.items()
    ]
    join_condition = expr(" AND ".join(predicates))
    joined = left.join(right.withColumnsRenamed(right_aliases), join_condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Apply :func:`join_null_safe` to a lookup of any size, salting the hot keys of ``df``.

    ``df`` is scanned three times, so it should be materialized. ``how`` must not keep unmatched lookup rows.
    """
    return join_null_safe(*salt_hot_keys(df, lookup, keys, salt_cols), how).drop(
        "_salt"
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    stored: bool = False,
    listed: str | None = None,
) -> DataFrame:
    """Broadcast join a lookup that fits the limit (see :func:`broadcast_if_small`), otherwise use :func:`join_skewed`.

    Above the limit, a semi or anti join shuffles only the rows that pass a Bloom filter of the lookup's
    keys. The filter is capped at the same limit, so once it is full, more keys mean more false positives.

    Above the limit, ``df`` is scanned more than once. A semi or anti join can broadcast more keys if the
    lookup stores one numeric key, ``listed``, as an array, which avoids repeating the other keys.
    """
    materialized = lookup if stored else materialize(lookup)
    if fits_broadcast_limit(materialized, listed):
        return join_null_safe(df, broadcast(materialized), keys, how, listed)
    if listed:
        materialized = materialized.withColumn(listed, explode(listed))
    max_words = _get_broadcast_limit(df) // BROADCAST_BYTES_PER_WORD
    if (
        how not in ("left_semi", "left_anti")
        or max_words < 1
        or not _are_keys_hash_compatible(df, materialized, keys)
    ):
        return join_skewed(df, materialized, keys, salt_cols, how)
    possible_matches, non_matches = _split_by_bloom_filter(
        df,
        materialized,
        keys,
        min(materialized.count() // KEYS_PER_WORD + 1, max_words),
    )
    joined = join_skewed(
        materialize(possible_matches), materialized.hint("merge"), keys, salt_cols, how
    )
    return non_matches.unionByName(joined) if how == "left_anti" else joined


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Lazily join a low-cardinality lookup, such as one row per state, to a DataFrame with many rows per key.

    Rows are salted by the hash of ``salt_col`` and the lookup is replicated for every salt value,
    so the largest state never lands in a single task. Spark may still broadcast a small lookup,
    but that avoids shuffling ``df`` only if it comes from an earlier shuffle. For materialized
    input, prefer :func:`join_broadcast_or_salted`.
    """
    salted, replicated_lookup, salted_keys = _add_salt(
        df, lookup, keys, [salt_col], lit(_get_capped_shuffle_partitions(df))
    )
    return salted.join(replicated_lookup, salted_keys, how).drop("_salt")


def join_broadcast_or_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Like :func:`join_salted`, but eagerly size the lookup and broadcast it if small, so ``df`` is not shuffled."""
    local_lookup = collect_if_few_rows(lookup)
    if local_lookup is None:
        return join_salted(df, lookup, keys, salt_col, how)
    return df.join(broadcast(local_lookup), list(keys), how)


def salt_hot_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join sides and the join keys, adding ``_salt`` to all three if ``df`` has hot keys.

    A hot key's rows are salted by the hash of ``salt_cols``, and its lookup rows are replicated for every
    salt value. Hot keys are detected by sampling, which affects only partitioning, never the join result.
    """
    n_partitions = _get_capped_shuffle_partitions(df)
    key_hash = xxhash64(*keys)
    sample_size = min(
        row_count := df.count(), n_partitions * SAMPLED_ROWS_PER_PARTITION
    )
    key_counts = (
        df.select(key_hash.alias("key"))
        .sample(sample_size / max(row_count, 1), seed=0)
        .groupBy("key")
        .count()
    )
    # A key is hot if it exceeds half an average partition, so there are at most about two per partition.
    hot_hashes = [
        row.key
        for row in key_counts.filter(
            col("count") > max(1, sample_size / (2 * n_partitions))
        ).collect()
    ]
    if not hot_hashes:
        return df, lookup, list(keys)
    n_salts = when(
        key_hash.isin(hot_hashes), min(n_partitions * SALTS_PER_PARTITION, MAX_SALTS)
    ).otherwise(1)
    return _add_salt(df, lookup, keys, salt_cols, n_salts)


def broadcast_if_small(lookup: DataFrame, stored: bool = False) -> DataFrame:
    """Estimate the size of a lookup that grows with the data, and broadcast it only if it is small.

    Broadcasting avoids shuffling the other side. Above ``spark.shareshift.broadcastBytes`` the join
    is a sort-merge over two plain shuffles, the plan shape that Spark's skew join optimization needs.
    The lookup is materialized once to a scratch table, unless ``stored`` says it already is.
    """
    materialized = lookup if stored else materialize(lookup)
    if fits_broadcast_limit(materialized):
        return broadcast(materialized)
    apply_missing_settings(materialized.sparkSession, SKEW_SETTINGS)
    return materialized.hint("merge")


def broadcast_if_few_rows(lookup: DataFrame) -> DataFrame:
    """Like :func:`broadcast_if_small`, but skip the scratch table if possible. Use for lookups that usually have few rows."""
    local_lookup = collect_if_few_rows(lookup)
    return (
        broadcast_if_small(lookup) if local_lookup is None else broadcast(local_lookup)
    )


def collect_if_few_rows(lookup: DataFrame) -> DataFrame | None:
    """Collect the lookup into a local DataFrame, or return None if it exceeds ``MAX_COLLECT_ROWS`` or the broadcast limit."""
    arrow_table = lookup.limit(MAX_COLLECT_ROWS + 1).toArrow()
    if (
        arrow_table.num_rows > MAX_COLLECT_ROWS
        or arrow_table.nbytes > _get_broadcast_limit(lookup)
    ):
        return None
    return lookup.sparkSession.createDataFrame(arrow_table, lookup.schema)


def fits_broadcast_limit(stored: DataFrame, listed: str | None = None) -> bool:
    """Whether a table is within ``spark.shareshift.broadcastBytes``. Only the ``listed`` numbers may be nested."""
    string_sizes = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in stored.dtypes
        if dtype in ("string", "binary")
    ]
    array_sizes = [f"{BYTES_PER_ARRAY_ELEMENT}L * size(`{listed}`)"] if listed else []
    row_bytes = " + ".join(
        [f"{BYTES_PER_FIELD * len(stored.columns)}L", *string_sizes, *array_sizes]
    )
    return stored.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[
        0
    ] <= _get_broadcast_limit(stored)


def _null_safe_contains_sql(value_col: str, array_col: str) -> str:
    """Build a null-safe array membership test. ``array_contains`` never matches null, but nulls sort first."""
    return f"if(`{value_col}` IS NULL, sort_array(`{array_col}`)[0] IS NULL, array_contains(`{array_col}`, `{value_col}`))"


def _are_keys_hash_compatible(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> bool:
    """Return whether equal keys are guaranteed to hash equally, which requires identical types and no collation."""
    df_types, lookup_types = (
        [dtype for _, dtype in side.select(*keys).dtypes] for side in (df, lookup)
    )
    return df_types == lookup_types and not any(
        "collate" in dtype for dtype in df_types
    )


def _split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``lookup`` and rows whose key definitely is not."""
    key_hash = col("_hash")
    word_index = pmod(shiftrightunsigned(key_hash, 6 * BITS_PER_KEY), lit(n_words))
    bits = [
        expr(f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))")
        for i in range(BITS_PER_KEY)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    hashed_df, hashed_lookup = (
        side.withColumn("_hash", xxhash64(*keys)) for side in (df, lookup)
    )
    bloom_filter = hashed_lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return tuple(
        hashed_df.join(broadcast(bloom_filter), might_contain, how).drop("_hash")
        for how in ("left_semi", "left_anti")
    )


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _get_capped_shuffle_partitions(df: DataFrame) -> int:
    return min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS)


def _add_salt(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    n_salts: Column,
) -> tuple[DataFrame, DataFrame, list[str]]:
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    # The salt is a deterministic function of the row, so a retried task assigns the same value.
    salted = df.withColumn("_salt", pmod(xxhash64(*salt_cols), n_salts).cast("int"))
    return salted, replicated_lookup, [*keys, "_salt"]
