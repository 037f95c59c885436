"""Join a low-cardinality label onto a DataFrame by key, without shuffling its rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillsight.functions.expressions import aliased_exprs, quoted
from tillsight.operators.joins import broadcast_limit, fits_broadcast, lookup
from tillsight.operators.screens import Screen
from tillsight.storage.scratch import materialize


def join_label(
    df: DataFrame,
    labels: DataFrame,
    key: str,
    label_col: str,
    common_labels: Sequence[str],
) -> DataFrame:
    """Inner join ``df`` with the ``label_col`` of a table that has one row per ``key``.

    A table too large to broadcast is encoded as a Bloom filter (``Screen``), with one flag bit for
    each of ``common_labels``. The filter is probed with every key in ``df``, and keys with a wrong
    result fall back to an exact lookup. Both DataFrames are scanned several times.
    """
    labels = labels.select(key, label_col)
    max_bytes = broadcast_limit(df)
    if max_bytes < 0 or fits_broadcast(labels):
        return lookup(df, labels, [key]).select(*df.columns, label_col)

    flags = {quoted(name): f"{2**bit}L" for bit, name in enumerate(common_labels)}
    encode_cases = " ".join(f"WHEN {name} THEN {flag}" for name, flag in flags.items())
    decode_cases = " ".join(f"WHEN {flag} THEN {name}" for name, flag in flags.items())
    encoded_label = f"CASE {label_col} {encode_cases} END"
    decoded_label = f"CASE _flags {decode_cases} END"
    key_hash = f"xxhash64({key})"
    bloom_filter = Screen.of(
        labels, key_hash, max_bytes, encoded_label, len(common_labels)
    )

    keyed = df.filter(f"{key} IS NOT NULL")
    exact_labels = (
        keyed.select(key)
        .distinct()
        .join(labels.selectExpr("*", "true AS _known"), key, "left")
    )
    corrections = materialize(
        bloom_filter.flagged(exact_labels, key_hash)
        .filter(f"_flags IS DISTINCT FROM {encoded_label}")
        .select(key, *aliased_exprs(_label=label_col, _known="_known IS NOT NULL"))
    )
    joined = lookup(
        bloom_filter.flagged(keyed, key_hash), corrections, [key], "left", keyed
    )
    resolved_label = aliased_exprs(
        **{label_col: f"IF(_known, _label, {decoded_label})"}
    )
    return joined.filter("_known IS NOT FALSE").select(*df.columns, *resolved_label)
