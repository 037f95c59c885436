"""Generate realistic synthetic invoices at any scale from a customer list, for load testing.

All randomness comes from hashes of row keys, so the output is independent of partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tillsight.functions.draws import DEFAULT_SEED, KeyedRandom
from tillsight.functions.expressions import double, aliased_exprs
from tillsight.operators.cleaning import CANCELLATION_PREFIX, SALE_PREFIX
from tillsight.operators.joins import lookup
from tillsight.operators.ranking import running_totals
from tillsight.schema import DATA_COLUMNS
from tillsight.session import target_parallelism
from tillsight.storage.scratch import materialize


@dataclass(frozen=True)
class Cohort:
    """The purchase behaviour of a customer cohort. Ranges are inclusive."""

    name: str
    share: float
    invoices: tuple[int, int]
    idle_days: tuple[int, int]


# Each cohort's share of customers, invoices per customer and days inactive before the end date.
COHORTS = (
    Cohort("champion", 0.10, (8, 25), (1, 30)),
    Cohort("loyal", 0.20, (5, 20), (10, 90)),
    Cohort("at_risk", 0.15, (2, 8), (60, 180)),
    Cohort("hibernating", 0.30, (1, 3), (150, 340)),
    Cohort("new", 0.25, (1, 3), (1, 60)),
)


@dataclass(frozen=True)
class Workload:
    """Settings for generated sales. The date range must exceed every cohort's ``idle_days``."""

    start: date = date(2010, 12, 1)
    end: date = date(2011, 12, 9)
    lines_per_invoice: tuple[int, int] = (1, 7)
    quantity: tuple[int, int] = (1, 14)
    price_spread: float = 0.1
    cohorts: Sequence[Cohort] = COHORTS
    seed: int = DEFAULT_SEED


# The largest weight is scaled to this value. Integer weights sum exactly in any order.
_WEIGHT_RESOLUTION = 2**32


def sample_weighted_choices(
    df: DataFrame, choices: DataFrame, key: str, random_bits: str
) -> DataFrame:
    """Join each row to one row of ``choices``, sampled in proportion to its ``weight``.

    ``key`` identifies a choice. Only positive, finite weights are used; if there are none, the
    added columns are null. Each choice covers a range of cumulative weight, and ranges are mapped
    to equal-width buckets so that the range lookup is an equi-join.
    """
    columns = [column for column in choices.columns if column != "weight"]
    choices = choices.filter("weight > 0 AND weight < double('Infinity')")
    num_choices, max_weight = choices.selectExpr("count(*)", "max(weight)").first()
    if not num_choices:
        null_columns = (
            lit(None).cast(choices.schema[name].dataType).alias(name)
            for name in columns
        )
        return df.select("*", *null_columns)

    scaled_weight = (
        f"greatest(ceil(weight / {double(max_weight)} * {_WEIGHT_RESOLUTION}), 1)"
    )
    ranges = running_totals(
        choices.selectExpr(*columns, f"{scaled_weight} AS own"), key, tickets="own"
    )
    ranges = materialize(ranges)
    total_weight = ranges.first().total_tickets
    bucket_width = total_weight // num_choices
    buckets = f"sequence((running_tickets - own) DIV {bucket_width}, (running_tickets - 1) DIV {bucket_width})"
    samples = df.selectExpr("*", f"pmod({random_bits}, {total_weight}L) AS ticket")
    return (
        lookup(
            samples.selectExpr("*", f"ticket DIV {bucket_width} AS slot"),
            ranges.selectExpr("*", f"explode({buckets}) AS slot"),
            ["slot"],
        )
        .filter("ticket >= running_tickets - own AND ticket < running_tickets")
        .select(*df.columns, *columns)
    )


def assign_profiles(
    customers: DataFrame, country_weights: DataFrame, workload: Workload = Workload()
) -> DataFrame:
    """Sample a ``cohort`` and a ``country`` independently for each ``customer_id``."""
    rng = KeyedRandom(("customer_id",), workload.seed)
    upper_bounds = list(accumulate(cohort.share for cohort in workload.cohorts))
    sample = expr(f"{rng.uniform('cohort')} * {double(upper_bounds[-1])}")
    cohort = coalesce(
        *(
            when(sample < bound, cohort.name)
            for cohort, bound in zip(workload.cohorts, upper_bounds)
        )
    )
    profiles = customers.select("customer_id", cohort.alias("cohort"))
    return sample_weighted_choices(
        profiles, country_weights, "country", rng.bits("country")
    )


def expand_to_lines(
    profiles: DataFrame, catalog: DataFrame, workload: Workload = Workload()
) -> DataFrame:
    """Generate dated invoices for each customer profile, with priced lines from the catalogue."""
    customer_rng = KeyedRandom(("customer_id",), workload.seed)
    order_rng = KeyedRandom(("customer_id", "order_no"), workload.seed)
    line_rng = KeyedRandom(("customer_id", "order_no", "line_no"), workload.seed)

    def sample_by_cohort(field: str) -> Column:
        cases = (
            when(
                col("cohort") == c.name,
                expr(customer_rng.integer(field, *getattr(c, field))),
            )
            for c in workload.cohorts
        )
        return coalesce(*cases).cast("int").alias(field)

    day_offset = order_rng.integer(
        "day", 1, f"{(workload.end - workload.start).days} - idle_days"
    )
    line_count = order_rng.integer("lines", *workload.lines_per_invoice)
    lines = (
        profiles.repartition(target_parallelism(profiles.sparkSession))
        .select(
            "customer_id",
            "country",
            sample_by_cohort("invoices"),
            sample_by_cohort("idle_days"),
        )
        .selectExpr("*", "explode(sequence(1, invoices)) AS order_no")
        .selectExpr(
            "*",
            f"'{SALE_PREFIX}' || string({order_rng.integer('number', 100_000, 999_999)}) AS invoice",
            f"CAST(date_add(DATE '{workload.start}', int({day_offset})) AS TIMESTAMP_NTZ) AS invoice_ts",
        )
        .selectExpr("*", f"explode(sequence(1, int({line_count}))) AS line_no")
    )
    products = catalog.filter("list_price > 0 AND list_price < double('Infinity')")
    products = products.selectExpr(
        "stock_code", "description", "list_price", "1D AS weight"
    )
    price_factor = (
        f"1 + {double(workload.price_spread)} * (2 * {line_rng.uniform('price')} - 1)"
    )
    return (
        sample_weighted_choices(lines, products, "stock_code", line_rng.bits("product"))
        .filter("stock_code IS NOT NULL")
        .select(
            "*",
            *aliased_exprs(
                quantity=line_rng.integer("quantity", *workload.quantity),
                price=f"round(list_price * ({price_factor}), 2)",
            ),
        )
        .select("order_no", "line_no", *DATA_COLUMNS)
    )


def inject_defects(
    lines: DataFrame,
    key_columns: Sequence[str] = ("row_seq",),
    cancel_rate: float = 0.02,
    anonymous_rate: float = 0.01,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject random cancellations and null customer IDs, adding a flag column for each."""
    rng = KeyedRandom(tuple(key_columns), seed)
    flagged = lines.select(
        *dict.fromkeys([*key_columns, *DATA_COLUMNS]),
        *aliased_exprs(
            made_cancelled=rng.chance("cancel", cancel_rate),
            made_anonymous=rng.chance("anonymous", anonymous_rate),
        ),
    )
    cancelled_invoice = (
        f"'{CANCELLATION_PREFIX}' || substr(invoice, {len(SALE_PREFIX) + 1})"
    )
    return flagged.withColumns(
        {
            "invoice": expr(f"IF(made_cancelled, {cancelled_invoice}, invoice)"),
            "quantity": expr("IF(made_cancelled, -quantity, quantity)"),
            "customer_id": expr("IF(made_anonymous, NULL, customer_id)"),
        }
    )


def generate_lines(
    customers: DataFrame,
    country_weights: DataFrame,
    catalog: DataFrame,
    workload: Workload = Workload(),
) -> DataFrame:
    """Generate raw invoice lines, including defects, for any table of ``customer_id`` values."""
    profiles = assign_profiles(customers, country_weights, workload)
    lines = expand_to_lines(profiles, catalog, workload)
    dirty_lines = inject_defects(
        lines, ("customer_id", "order_no", "line_no"), seed=workload.seed
    )
    return dirty_lines.select(*DATA_COLUMNS)
