"""Market basket analysis: products that are bought together.

A basket is the set of stock codes on one customer's invoice. All baskets are included and the
result is exact, but very large baskets do not incur a quadratic cost:

* A code that occurs in a single basket cannot be in a frequent pair, so it is pruned up front.
* A code that occurs in only one *large* basket is not paired there. Any frequent pair containing
  it also occurs in a small basket, so the large basket is added to its count with a lookup.
* The remaining codes in large baskets are paired in blocks distributed across the cluster.
"""

from pyspark.sql import DataFrame

from tillsight.functions.expressions import aliased_exprs
from tillsight.functions.frames import union_by_name
from tillsight.operators.joins import lookup
from tillsight.session import target_parallelism
from tillsight.storage.scratch import materialize

# Baskets with more codes than this are large, and are split into blocks of about this size.
BLOCK_SIZE = 256

_BASKET_KEYS = ["customer_id", "invoice"]


def basket_pairs(sales: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return all code pairs that co-occur in at least two baskets, with confidence and lift."""
    items = materialize(
        sales.filter("invoice IS NOT NULL AND stock_code IS NOT NULL")
        .select(*_BASKET_KEYS, "stock_code")
        .distinct()
    )
    basket_sizes = materialize(items.groupBy(*_BASKET_KEYS).count())
    is_large = f"count > {int(block_size)}"
    num_baskets, num_large_baskets = basket_sizes.selectExpr(
        "count(*)", f"count_if({is_large})"
    ).first()

    if num_large_baskets:
        num_blocks_expr = f"int(ceil(count / {int(block_size)})) AS blocks"
        large_baskets = basket_sizes.filter(is_large).selectExpr(
            *_BASKET_KEYS, num_blocks_expr
        )
        items = lookup(items, large_baskets, _BASKET_KEYS, "left")
    else:
        items = items.selectExpr("*", "int(NULL) AS blocks")
    code_counts = materialize(
        items.groupBy("stock_code")
        .agg(*aliased_exprs(code_baskets="count(*)", large_baskets="count(blocks)"))
        .filter("code_baskets >= 2")
    )
    items = lookup(items, code_counts, ["stock_code"])

    small_blocks = _build_blocks(items.filter("blocks IS NULL"))
    if num_large_baskets:
        pairs = _pairs_with_large_baskets(
            small_blocks, items.filter("blocks IS NOT NULL")
        )
    else:
        pairs = _count_pairs(_pairs_within_blocks(small_blocks))
    return _with_association_metrics(
        pairs.filter("baskets >= 2"), code_counts, num_baskets
    )


def _build_blocks(items: DataFrame, *keys: str) -> DataFrame:
    """Collect sorted ``codes`` per basket or block, repartitioning as pairing multiplies rows."""
    return (
        items.repartition(target_parallelism(items.sparkSession), *_BASKET_KEYS, *keys)
        .groupBy(*_BASKET_KEYS, *keys)
        .agg(*aliased_exprs(codes="sort_array(collect_list(stock_code))"))
    )


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    """Generate the code pairs within each block."""
    return blocks.selectExpr(
        "codes", "posexplode(codes) AS (position, code_a)"
    ).selectExpr("code_a", "explode(slice(codes, position + 2, size(codes))) AS code_b")


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    """Generate pairs that span two blocks of a basket, keyed by block pair to distribute work."""
    block_pairs = blocks.selectExpr("*", "explode(sequence(0, blocks - 1)) AS other")
    lower = block_pairs.filter("block < other").select(
        *_BASKET_KEYS, "block", "other", "codes"
    )
    upper = block_pairs.filter("block > other").selectExpr(
        *_BASKET_KEYS, "other AS block", "block AS other", "codes AS other_codes"
    )
    # Spark's size estimates ignore the explode, so force a sort-merge join to avoid a broadcast.
    return (
        lower.join(upper.hint("merge"), [*_BASKET_KEYS, "block", "other"])
        .repartition(target_parallelism(blocks.sparkSession))
        .selectExpr("explode(codes) AS one", "other_codes")
        .selectExpr("one", "explode(other_codes) AS two")
        .selectExpr("least(one, two) AS code_a", "greatest(one, two) AS code_b")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("code_a", "code_b").agg(*aliased_exprs(baskets="count(*)"))


def _pairs_with_large_baskets(
    small_blocks: DataFrame, large_items: DataFrame
) -> DataFrame:
    """Return exact basket counts per pair. Pairs that occur only once may be omitted."""
    large_items = materialize(large_items)
    shared_items = large_items.filter("large_baskets >= 2")
    shared_items = shared_items.selectExpr(
        "*", "pmod(hash(stock_code), blocks) AS block"
    )
    large_blocks = _build_blocks(shared_items, "blocks", "block")
    pair_counts = materialize(
        _count_pairs(
            union_by_name(
                _pairs_within_blocks(small_blocks),
                _pairs_within_blocks(large_blocks),
                _pairs_across_blocks(large_blocks),
            )
        )
    )

    # If a code is in exactly one large basket, count that basket when it also has the other code.
    basket_key = "struct(customer_id, invoice)"
    unpaired_items = large_items.filter("large_baskets = 1")
    pairs = pair_counts
    for side in "ab":
        basket_by_code = unpaired_items.selectExpr(
            f"stock_code AS code_{side}", f"{basket_key} AS sole_{side}"
        )
        pairs = lookup(
            pairs, basket_by_code, [f"code_{side}"], "left", key_counts_from=pair_counts
        )
    keyed_pairs = pairs.selectExpr(
        *pair_counts.columns,
        "coalesce(sole_a, sole_b) AS basket",
        "IF(sole_a IS NULL, code_a, code_b) AS stock_code",
    )
    basket_items = large_items.selectExpr(
        f"{basket_key} AS basket", "stock_code", "1 AS found"
    )
    return lookup(
        keyed_pairs, basket_items, ["basket", "stock_code"], "left"
    ).selectExpr("code_a", "code_b", "baskets + coalesce(found, 0) AS baskets")


def _with_association_metrics(
    pairs: DataFrame, code_counts: DataFrame, num_baskets: int
) -> DataFrame:
    for side in "ab":
        counts = code_counts.selectExpr(
            f"stock_code AS code_{side}", f"code_baskets AS baskets_{side}"
        )
        pairs = lookup(pairs, counts, [f"code_{side}"])
    return pairs.selectExpr(
        "code_a",
        "code_b",
        "baskets",
        "baskets_a",
        "baskets_b",
        "baskets / baskets_a AS confidence_a",
        "baskets / baskets_b AS confidence_b",
        f"double(baskets) * {num_baskets} / (double(baskets_a) * baskets_b) AS lift",
    )
