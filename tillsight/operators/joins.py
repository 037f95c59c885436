"""Joins that handle data skew by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from tillsight.functions.expressions import comma_separated
from tillsight.operators.screens import Screen
from tillsight.session import target_parallelism
from tillsight.storage.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.tillsight.broadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 2**20
_FIELD_BYTES = 8
_HASH_ENTRY_BYTES = 32

# Fraction of rows sampled to detect skewed keys. The join itself always uses all rows.
_KEY_SAMPLE_FRACTION = 0.02


def broadcast_limit(df: DataFrame) -> int:
    """Return the broadcast size limit in bytes, or -1 if the session disables broadcast joins."""
    conf = df.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its size, including variable-width data, allows a broadcast."""
    max_bytes = broadcast_limit(df)
    if max_bytes < 0:
        return False
    size_exprs = [str(_HASH_ENTRY_BYTES + _FIELD_BYTES * len(df.columns))]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType, ArrayType, StructType)):
            size_exprs.append(f"coalesce(octet_length(string(`{field.name}`)), 0)")
    return (
        df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
        <= max_bytes
    )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_counts_from: DataFrame | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join ``facts`` to a dimension table with one or a few rows per join key.

    A small dimension is broadcast. Otherwise each skewed key is salted in proportion to its share
    of the fact rows, and only the dimension rows for those keys are replicated.

    ``dimension`` is read twice, so pass a materialized table or a cheap view of one. If ``facts``
    is expensive, pass a cheaper DataFrame with a similar key distribution as ``key_counts_from``.
    The salt hashes all fact columns by default; a subset in ``spread_by`` allows column pruning.
    """
    keys = list(keys)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), keys, how)

    skewed_keys = _find_skewed_keys(
        facts if key_counts_from is None else key_counts_from, keys
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined = df.withColumn("_key", struct(*keys)).join(
            broadcast(skewed_keys), "_key", "left"
        )
        return joined.selectExpr(
            *(f"`{name}`" for name in df.columns), f"{salt_sql} AS _salt"
        )

    # The partition ID spreads identical rows and, unlike a random salt, is stable across retries.
    salt_columns = facts.columns if spread_by is None else spread_by
    hash_args = comma_separated(
        [*(f"`{name}`" for name in salt_columns), "spark_partition_id()"]
    )
    salted_facts = add_salt(
        facts, f"IF(_salts IS NULL, 0, pmod(hash({hash_args}), _salts))"
    )
    replicated_dimension = add_salt(
        dimension, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return salted_facts.join(replicated_dimension, [*keys, "_salt"], how).drop("_salt")


def find_candidate_keys(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str], incoming_count: int
) -> DataFrame:
    """Return a superset of the keys in a large stored table that also occur in ``incoming``.

    Prefilters the table map-side on the incoming key hashes, so only likely matches are shuffled
    for an exact comparison. Falls back to a ``Screen`` if there are too many hashes to broadcast.
    """
    existing, max_bytes = existing.selectExpr(*keys), broadcast_limit(existing)
    if max_bytes < 0:
        return existing
    key_hash = f"xxhash64({comma_separated(keys)})"
    if incoming_count * (_HASH_ENTRY_BYTES + _FIELD_BYTES) > max_bytes:
        _, candidates = Screen.of(incoming, key_hash, max_bytes).split(
            existing, key_hash
        )
        return candidates
    hashes = broadcast(incoming.selectExpr(f"{key_hash} AS _hash"))
    return existing.join(hashes, expr(f"{key_hash} = _hash"), "left_semi")


def _find_skewed_keys(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Find keys (including null) exceeding 1/8 of a task's rows, with salt counts in ``_salts``.

    Fewer than ``num_buckets`` keys can exceed one bucket, which bounds the result size. The key
    counts are materialized so both sides of the join see the same keys, even after a retry.
    """
    num_buckets = 8 * target_parallelism(facts.sparkSession)
    sampled_keys = facts.select(struct(*keys).alias("_key")).sample(
        _KEY_SAMPLE_FRACTION, seed=0
    )
    key_counts = materialize(sampled_keys.groupBy("_key").count())
    rows_per_bucket = (
        key_counts.selectExpr("coalesce(sum(count), 0)").first()[0] // num_buckets + 1
    )
    skewed_keys = key_counts.filter(f"count > {rows_per_bucket}")
    return skewed_keys.selectExpr(
        "_key", f"int(ceil(count / {rows_per_bucket})) AS _salts"
    )
