"""Recommend products that a customer has not purchased yet.

The model is a truncated SVD of the customer-item purchase matrix (Cremonesi, Koren and Turrin,
2010), with best sellers and bulk buyers down-weighted. It is fitted by subspace iteration, which
alternates between summing item vectors per customer and customer vectors per item. Both sets of
vectors are DataFrames. If the item vectors are small enough to broadcast, tasks sum and score whole
purchase histories against them (``taste_vectors``). Otherwise they are joined to the purchases.

Both strategies return the same recommendations as scoring the whole catalogue. For a large
catalogue, the shortlist of a customer's taste group gives a score threshold, a lower bound on the
score of their last recommendation. Every item belongs to a cluster with an upper bound on its
scores, and the customer is scored against all clusters whose bound meets the threshold. Best
sellers backfill the list when too few unpurchased items score above 0.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, desc, explode, expr, posexplode

from tillsight.functions.draws import DEFAULT_SEED, KeyedRandom
from tillsight.functions.expressions import (
    double,
    array_element_exprs,
    comma_separated,
    aliased_exprs,
    round_scaled,
)
from tillsight.functions.frames import union_by_name, top_per_group
from tillsight.operators import taste_vectors
from tillsight.operators.joins import broadcast_limit, lookup
from tillsight.operators.ranking import running_totals
from tillsight.session import target_parallelism
from tillsight.storage.scratch import materialize

# Histories much shorter than this carry little signal and are down-weighted.
_SHORT_HISTORY_LENGTH = 20
# Round scores so that floating-point summation order cannot break a tie.
_SCORE_DIGITS = 9
# Items sharing a direction are bucketed by norm into this many bands, two per halving.
_LENGTH_BANDS = 16
# Widen bounds by this fraction of the vector norms, well above any rounding error.
_BOUND_TOLERANCE = 1e-6
# Number of customers per batch when computing bounds.
_BOUND_BATCH_ROWS = 256


@dataclass(frozen=True)
class RecommenderSettings:
    """Number of recommendations per customer and model hyperparameters.

    ``taste_groups``, ``shortlist`` and ``product_directions`` affect performance, never results.
    """

    places: int = 5
    factors: int = 32
    passes: int = 3
    taste_groups: int = 256
    shortlist: int = 64
    seed: int = DEFAULT_SEED
    product_directions: int = 256


@dataclass(frozen=True)
class Purchases:
    """Customer-item interactions, with ``item`` indexed from 0 by descending buyer count."""

    products: DataFrame
    bought: DataFrame
    product_count: int
    mean_buyers: float | None

    @classmethod
    def of(cls, sales: DataFrame) -> "Purchases":
        """Index the distinct (customer, stock code) pairs in the sales lines."""
        pairs = materialize(_distinct_purchases(sales))
        buyer_counts = pairs.groupBy("stock_code").agg(
            *aliased_exprs(buyers="count(*)")
        )
        ranked = running_totals(
            buyer_counts, expr("struct(-buyers, stock_code)"), rows="1L"
        )
        products = materialize(
            ranked.selectExpr(*buyer_counts.columns, "running_rows - 1 AS item")
        )
        indexed = lookup(pairs, products.select("stock_code", "item"), ["stock_code"])
        indexed = indexed.select("customer_id", "item").repartition(
            target_parallelism(sales.sparkSession)
        )
        stats = products.selectExpr("count(*)", "avg(buyers)").first()
        return cls(products, materialize(indexed), *stats)

    def catalogue_fits(self, numbers: int) -> bool:
        """Return whether ``numbers`` 8-byte values per product fit within the broadcast limit."""
        return self.product_count * numbers * 8 <= broadcast_limit(self.products)

    @cached_property
    def histories(self) -> DataFrame:
        """One row per customer with their purchased ``items``, bounded by the catalogue size."""
        by_customer = self.bought.repartition(
            target_parallelism(self.bought.sparkSession), "customer_id"
        )
        items = aliased_exprs(items="sort_array(collect_list(item))")
        return materialize(by_customer.groupBy("customer_id").agg(*items))


def recommend(
    purchases: Purchases, settings: RecommenderSettings = RecommenderSettings()
) -> DataFrame:
    """Return each customer's top unpurchased products; ``place`` ranks by descending ``score``."""
    tastes, appeals = _fit_factors(purchases, settings)
    strategy = (
        _recommend_by_broadcast
        if purchases.catalogue_fits(settings.factors)
        else _recommend_by_join
    )
    top_items = materialize(strategy(purchases, tastes, appeals, settings))
    recommendations = lookup(top_items, purchases.products.drop("buyers"), ["item"])
    return recommendations.select("customer_id", "place", "stock_code", "score")


def holdout_hits(
    recommendations: DataFrame,
    purchases: Purchases,
    holdout_sales: DataFrame,
    places: int,
) -> DataFrame:
    """Return one row of holdout hit counts for the recommendations and a best-seller baseline.

    The baseline recommends each customer's ``places`` most popular unpurchased products.
    """
    best_sellers = lookup(
        _most_popular_unpurchased(purchases, places), purchases.products, ["item"]
    )
    keys = ["customer_id", "stock_code"]
    outcomes = (
        union_by_name(
            recommendations.selectExpr(*keys, "true AS recommended"),
            best_sellers.selectExpr(*keys, "true AS popular"),
            holdout_sales.selectExpr(*keys, "true AS bought"),
        )
        .groupBy(*keys)
        .agg(
            *aliased_exprs(
                recommended="max(recommended)",
                popular="max(popular)",
                bought="max(bought)",
            )
        )
    )
    return outcomes.agg(
        *aliased_exprs(
            recommendations="count(recommended)",
            hits="count_if(recommended AND bought)",
            best_seller_hits="count_if(popular AND bought)",
        )
    )


def _distinct_purchases(sales: DataFrame) -> DataFrame:
    return (
        sales.filter("stock_code IS NOT NULL")
        .select("customer_id", "stock_code")
        .distinct()
    )


def _fit_factors(
    purchases: Purchases, settings: RecommenderSettings
) -> tuple[DataFrame, DataFrame]:
    """Fit customer (``taste``) and item (``appeal``) factors, whose dot product is the score."""
    damping = f"sqrt(buyers + {double(purchases.mean_buyers)})"
    weight_cols = [
        "item",
        *aliased_exprs(vector="transform(factors, factor -> factor / damping)"),
    ]

    def vector_sum_sql(vector: str, divisor: str) -> str:
        exprs = (
            f"sum({elem} / {divisor})"
            for elem in array_element_exprs(vector, settings.factors)
        )
        return f"array({comma_separated(exprs)})"

    def compute_tastes(factors: DataFrame) -> DataFrame:
        if purchases.catalogue_fits(settings.factors):
            taste = taste_vectors.sum_item_vectors(
                factors.select(weight_cols), settings.factors
            )
            return purchases.histories.select("customer_id", taste.alias("taste"))
        by_customer = lookup(purchases.bought, factors, ["item"]).groupBy("customer_id")
        aggs = aliased_exprs(
            owned="count(*)", taste=vector_sum_sql("factors", "damping")
        )
        return materialize(by_customer.agg(*aggs))

    def sum_tastes_by_item(factors: DataFrame) -> DataFrame:
        if purchases.catalogue_fits(settings.factors):
            partial_sums = taste_vectors.sum_buyer_vectors(
                purchases.histories,
                factors.select(weight_cols),
                settings.factors,
                _SHORT_HISTORY_LENGTH,
            ).groupBy("item")
            return partial_sums.agg(
                *aliased_exprs(buyers="sum(buyers)", sums=vector_sum_sql("taste", "1"))
            )
        by_item = lookup(
            purchases.bought, compute_tastes(factors), ["customer_id"]
        ).groupBy("item")
        weighted_sum = vector_sum_sql("taste", f"(owned + {_SHORT_HISTORY_LENGTH})")
        return by_item.agg(*aliased_exprs(buyers="count(*)", sums=weighted_sum))

    # Cap the rank: a full-rank model would only reproduce each customer's existing purchases.
    rank = max(min(settings.factors, purchases.product_count // 4), 1)
    noise = KeyedRandom(("item", "n"), settings.seed).uniform("factors")
    init_sql = f"transform(sequence(1, {settings.factors}), n -> {noise} - 0.5)"
    factors = purchases.products.select(
        "item", *aliased_exprs(damping=damping, factors=init_sql)
    )
    for passes_left in reversed(range(settings.passes)):
        sums = sum_tastes_by_item(factors).selectExpr(
            "item",
            f"{damping} AS damping",
            f"transform(sums, s -> s / {damping}) AS factors",
        )
        # Keep the extra components until the last pass to speed up convergence.
        num_components = settings.factors if passes_left else rank
        factors = _orthonormalize_factors(
            materialize(sums), settings.factors, num_components
        )
    appeal_sql = "transform(factors, factor -> factor * damping) AS appeal"
    return compute_tastes(factors), factors.selectExpr("item", appeal_sql)


def _orthonormalize_factors(products: DataFrame, size: int, kept: int) -> DataFrame:
    """Truncate ``factors`` to the top ``kept`` components and orthonormalize them."""
    rows = products.selectExpr(
        "factors", "posexplode(factors) AS (row, value)"
    ).groupBy("row")
    sums = comma_separated(
        f"sum(value * {elem})" for elem in array_element_exprs("factors", size)
    )
    gram = np.zeros((size, size))
    for row, values in rows.agg(expr(f"array({sums})")).collect():
        gram[row] = values
    eigvals, eigvecs = np.linalg.eigh(gram)
    # Keep components with tied eigenvalues together, or rounding error would choose among them.
    mask = eigvals > max(1e-10 * eigvals.max(), (1 - 1e-6) * eigvals[-kept])
    inverse_sqrt = eigvecs[:, mask] / np.sqrt(eigvals[mask]) @ eigvecs[:, mask].T
    return materialize(
        products.withColumn("factors", _multiply_by_matrix("factors", inverse_sqrt))
    )


def _recommend_by_broadcast(
    purchases: Purchases,
    tastes: DataFrame,
    appeals: DataFrame,
    settings: RecommenderSettings,
) -> DataFrame:
    vectors = appeals.selectExpr("item", "appeal AS vector")
    places = settings.places
    top_items = taste_vectors.top_unpurchased_items(
        vectors, settings.factors, places, _SCORE_DIGITS
    )
    candidates_sql = (
        f"array_union(picks.item, {_first_unpurchased_sql(purchases, places)})"
    )
    return (
        tastes.join(purchases.histories, "customer_id")
        .withColumn("picks", top_items)
        .selectExpr(
            "*", f"posexplode(slice({candidates_sql}, 1, {places})) AS (n, item)"
        )
        .select(
            "customer_id",
            "item",
            *aliased_exprs(score="nvl(get(picks, n).score, 0)", place="n + 1"),
        )
    )


def _recommend_by_join(
    purchases: Purchases,
    tastes: DataFrame,
    appeals: DataFrame,
    settings: RecommenderSettings,
) -> DataFrame:
    order_by = [desc("score"), "item"]

    def get_top_unpurchased(scored: DataFrame) -> DataFrame:
        unpurchased = scored.join(
            purchases.bought, ["customer_id", "item"], "left_anti"
        )
        return top_per_group(unpurchased, "customer_id", order_by, settings.places)

    top_shortlisted = get_top_unpurchased(
        _score_shortlisted_items(tastes, appeals, settings)
    )
    kth_best = top_shortlisted.filter(f"place = {settings.places}")
    queries = tastes.join(kth_best, "customer_id", "left").selectExpr(
        "customer_id", "taste", f"greatest(score, 1e-{_SCORE_DIGITS}) AS floor"
    )
    queries = materialize(queries.repartition(target_parallelism(tastes.sparkSession)))
    top_items = materialize(
        get_top_unpurchased(
            _find_pairs_above_threshold(queries, appeals, settings)
        ).drop("place")
    )

    # Every customer has a purchase, so the best-seller fallback provides a full list for each.
    fallback_items = _most_popular_unpurchased(purchases, settings.places)
    candidates = union_by_name(top_items, fallback_items).groupBy("customer_id", "item")
    candidates = candidates.agg(*aliased_exprs(score="coalesce(max(score), 0)"))
    return top_per_group(candidates, "customer_id", order_by, settings.places)


def _score_shortlisted_items(
    tastes: DataFrame, appeals: DataFrame, settings: RecommenderSettings
) -> DataFrame:
    """Score each customer against the items on their taste group's shortlist."""
    random_key = expr(KeyedRandom(("customer_id",), settings.seed).bits("taste group"))
    sampled_customers = tastes.orderBy(random_key).limit(settings.taste_groups)
    directions = _collect_unit_vectors(
        sampled_customers.select("taste"), settings.factors
    )

    ratings = appeals.select(
        "item", posexplode(_multiply_by_matrix("appeal", directions.T))
    )
    shortlists = top_per_group(
        ratings.selectExpr("item", "pos AS group", "round(col, 9) AS rating"),
        "group",
        [desc("rating"), "item"],
        settings.shortlist,
    )
    # Safe to broadcast: the settings bound the shortlists regardless of catalogue size.
    shortlists = appeals.join(broadcast(shortlists.select("group", "item")), "item")
    members = tastes.withColumn(
        "nearness", _multiply_by_matrix("taste", directions.T)
    ).selectExpr(
        "customer_id",
        "taste",
        "int(array_position(nearness, array_max(nearness))) - 1 AS group",
    )
    pairs = members.join(broadcast(shortlists), "group")
    return pairs.selectExpr(
        "customer_id", "item", f"{_score_sql(settings.factors)} AS score"
    )


def _find_pairs_above_threshold(
    queries: DataFrame, appeals: DataFrame, settings: RecommenderSettings
) -> DataFrame:
    """Return all customer-item pairs whose ``score`` is at least the customer's ``floor``."""
    random_key = expr(KeyedRandom(("item",), settings.seed).bits("product direction"))
    sampled_items = appeals.orderBy(random_key).limit(settings.product_directions)
    directions = _collect_unit_vectors(sampled_items.select("appeal"), settings.factors)
    products = _cluster_items(appeals, directions)
    probes = queries.withColumn(
        "cluster", explode(_candidate_clusters(products, directions))
    )
    members = products.select("cluster", "item", "appeal")
    pairs = lookup(probes, members, ["cluster"], spread_by=["customer_id"])
    scored = pairs.withColumn("score", expr(_score_sql(settings.factors)))
    return scored.filter("score >= floor").select("customer_id", "item", "score")


def _cluster_items(appeals: DataFrame, directions: np.ndarray) -> DataFrame:
    """Assign each item a ``cluster``, with its components ``along`` and ``across`` the axis."""
    norm = expr("sqrt(aggregate(appeal, 0D, (total, part) -> total + part * part))")
    max_norm = appeals.agg(F.max(norm)).first()[0] or 1
    # log2(0) is null, so zero vectors fall into the last band.
    band = f"least(int(-2 * log2(length / {double(max_norm)})), {_LENGTH_BANDS - 1})"
    nearest_direction = "int(array_position(nearness, array_max(nearness))) - 1"
    projected = appeals.withColumns(
        {"length": norm, "nearness": _multiply_by_matrix("appeal", directions.T)}
    )
    cluster_cols = aliased_exprs(
        cluster=f"({nearest_direction}) * {_LENGTH_BANDS} + {band}",
        along="array_max(nearness)",
        across="sqrt(greatest(pow(length, 2) - pow(array_max(nearness), 2), 0))",
    )
    return materialize(projected.select("item", "appeal", *cluster_cols))


def _candidate_clusters(products: DataFrame, directions: np.ndarray) -> Column:
    """Return the clusters whose score upper bound for a row's ``taste`` is at least its ``floor``.

    Each cluster has a bounding cylinder around its axis, and the maximum score lies on its rim.
    The settings bound the number of clusters regardless of catalogue size.
    """
    extents = aliased_exprs(low="min(along)", high="max(along)", radius="max(across)")
    cylinders = products.groupBy("cluster").agg(*extents).collect()
    clusters, low, high, radius = np.array(cylinders, float).reshape(-1, 4).T
    clusters = clusters.astype(np.int32)
    axes = directions[clusters // _LENGTH_BANDS].T
    tolerance = _BOUND_TOLERANCE * (np.maximum(high, -low) + radius)

    @arrow_udf("array<int>")
    def prune_clusters(tastes: pa.Array, thresholds: pa.Array) -> pa.Array:
        tastes = tastes.flatten().to_numpy().reshape(-1, len(axes))
        thresholds = thresholds.to_numpy()
        counts, candidates = [[0]], [clusters[:0]]
        for start in range(0, len(tastes), _BOUND_BATCH_ROWS):
            batch = slice(start, start + _BOUND_BATCH_ROWS)
            axial = tastes[batch] @ axes
            norm = np.linalg.norm(tastes[batch], axis=1, keepdims=True)
            radial = np.sqrt(np.maximum(norm**2 - axial**2, 0))
            bounds = (
                np.maximum(axial * low, axial * high)
                + radial * radius
                + norm * tolerance
            )
            is_candidate = bounds.round(_SCORE_DIGITS) >= thresholds[batch, None]
            counts.append(is_candidate.sum(axis=1))
            candidates.append(clusters[is_candidate.nonzero()[1]])
        return pa.ListArray.from_arrays(
            np.concatenate(counts).cumsum(), np.concatenate(candidates)
        )

    return prune_clusters.asNondeterministic()("taste", "floor")


def _collect_unit_vectors(vectors: DataFrame, size: int) -> np.ndarray:
    """Collect a small single-column DataFrame of vectors and normalize them to unit length."""
    directions = np.array(
        [vector for (vector,) in vectors.collect()] or np.zeros((1, size))
    )
    return directions / (
        np.linalg.norm(directions, axis=1, keepdims=True) + np.finfo(float).tiny
    )


def _score_sql(size: int) -> str:
    terms = zip(array_element_exprs("taste", size), array_element_exprs("appeal", size))
    return round_scaled(
        " + ".join(f"{taste} * {appeal}" for taste, appeal in terms), _SCORE_DIGITS
    )


def _multiply_by_matrix(vector: str, matrix: np.ndarray) -> Column:
    """Multiply a vector column by a small matrix using a vectorized Arrow UDF."""

    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        product = vectors.flatten().to_numpy().reshape(-1, len(matrix)) @ matrix
        offsets = np.arange(len(product) + 1) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, product.ravel())

    # Mark as nondeterministic, or a join's filter on the result is pushed down and runs it twice.
    return multiply.asNondeterministic()(vector)


def _first_unpurchased_sql(purchases: Purchases, places: int) -> str:
    """Return SQL for the first ``places`` items that are not in a history's ``items``."""
    candidates_sql = (
        f"sequence(0L, least(size(items) + {places}, {purchases.product_count}) - 1L)"
    )
    return f"slice(array_except({candidates_sql}, items), 1, {places})"


def _most_popular_unpurchased(purchases: Purchases, places: int) -> DataFrame:
    """Return each customer's ``places`` most popular unpurchased items.

    These either start the item index or closely follow a purchased item, so each purchase generates
    a few candidates. With ``owned`` purchases, all are among the first ``owned + places`` items.
    """
    if purchases.catalogue_fits(1):
        item_sql = f"explode({_first_unpurchased_sql(purchases, places)}) AS item"
        return purchases.histories.selectExpr("customer_id", item_sql)
    counts = materialize(
        purchases.bought.groupBy("customer_id").agg(*aliased_exprs(owned="count(*)"))
    )
    popular_purchases = lookup(purchases.bought, counts, ["customer_id"]).filter(
        f"item < owned + {places}"
    )
    unpurchased = (
        union_by_name(popular_purchases, counts.selectExpr("*", "-1L AS item"))
        .selectExpr(
            "customer_id", f"posexplode(sequence(item, item + {places})) AS (gap, item)"
        )
        .groupBy("customer_id", "item")
        .agg(*aliased_exprs(gap="min(gap)"))
        .filter(f"gap > 0 AND item < {purchases.product_count}")
    )
    return top_per_group(unpurchased, "customer_id", ["item"], places).select(
        "customer_id", "item"
    )
