"""The marketing playbook for each segment, and the outputs built from it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.expressions import double, aliased_exprs, round_binary
from tillsight.functions.frames import create_small_df, union_by_name
from tillsight.operators import segments
from tillsight.operators.joins import lookup

FALLBACK_COLOR = "#888"

_PLAYBOOK_SCHEMA = """
    segment string, color string, emoji string, value_tier string, description string,
    strategy string, actions array<string>, clv_outlook string, risk string
"""
_STARTER_PLAYBOOK = (
    (
        segments.CHAMPIONS,
        "#15803d",
        "🥇",
        "high",
        "In the top quarter for orders and spend, and active lately.",
        "Protect the relationship with service rather than discounts.",
        [
            "Assign a named contact",
            "Reserve scarce stock for them",
            "Ask what the range is missing",
            "Follow up on every delivery problem",
        ],
        "Carries most of next year's revenue.",
        "low",
    ),
    (
        segments.LOYAL,
        "#1d4ed8",
        "🤝",
        "high",
        "Active lately, with at least a typical number of orders.",
        "Find the one habit that would close the gap to the top segment.",
        [
            "Suggest products often bought with their favourites",
            "Offer a standing order",
            "Quote volume prices",
            "Introduce one range they have never tried",
        ],
        "Steady, with room to grow.",
        "low to medium",
    ),
    (
        segments.PROMISING,
        "#7e22ce",
        "✨",
        "growth",
        "Active lately, but with few orders so far.",
        "Remove every obstacle to the next order.",
        [
            "Check that the last order arrived well",
            "Send a one-step reorder link",
            "Waive carriage on the next order",
            "Ask what they buy elsewhere",
        ],
        "Open; the next order decides.",
        "medium",
    ),
    (
        segments.AT_RISK,
        "#b45309",
        "📉",
        "intervene",
        "Above typical in orders and spend, but quiet for longer than most.",
        "Get in touch in person before a competitor becomes the habit.",
        [
            "Call the account",
            "Settle any open complaint or credit",
            "Make an offer on their three favourite products",
            "Set a date to check again",
        ],
        "Large, and easily lost.",
        "high",
    ),
    (
        segments.HIBERNATING,
        "#64748b",
        "🌙",
        "dormant",
        "Few orders, none of them recent.",
        "Stay visible at the lowest possible cost.",
        [
            "Verify the contact details",
            "Include them in seasonal mailings only",
            "Offer end-of-line stock",
            "Stop paid contact after two silent campaigns",
        ],
        "Small.",
        "very high",
    ),
    (
        segments.NEEDS_ATTENTION,
        "#b91c1c",
        "🔍",
        "intervene",
        "Ordered repeatedly but spent little, then went quiet; or has no dated order.",
        "Learn why orders stayed small before spending on offers.",
        [
            "Repair missing order dates",
            "Compare carriage charges with order values",
            "Propose a small mixed case",
            "Ask one question about the last order",
        ],
        "Unclear.",
        "high",
    ),
)


@dataclass(frozen=True)
class RadarScales:
    """Scale factors that convert feature means to radar chart scores from 0 to 100."""

    days_per_point: float = 3.6
    points_per_order: float = 5
    spend_per_point: float = 50
    order_value_per_point: float = 30


def starter_playbook(spark: SparkSession) -> DataFrame:
    """Return the default playbook, for teams that have not defined their own."""
    return create_small_df(spark, _STARTER_PLAYBOOK, _PLAYBOOK_SCHEMA)


def with_playbook(df: DataFrame, playbook: DataFrame) -> DataFrame:
    """Left join the playbook on ``segment``; its columns are null for unmatched segments."""
    return lookup(df, playbook, ["segment"], "left")


def customer_actions(customers: DataFrame, playbook: DataFrame) -> DataFrame:
    """Return one row per customer and recommended action; ``action_no`` is 0 if there is none."""
    guidance_columns = ("value_tier", "risk", "clv_outlook", "strategy")
    enriched = with_playbook(
        customers.select("customer_id", "segment"),
        playbook.select("segment", "actions", *guidance_columns),
    )
    return enriched.selectExpr(
        "*", "posexplode_outer(actions) AS (position, action)"
    ).selectExpr(
        "customer_id",
        "coalesce(position + 1, 0) AS action_no",
        "segment",
        "action",
        *guidance_columns,
    )


def radar_scores(
    summary: DataFrame, playbook: DataFrame, scales: RadarScales = RadarScales()
) -> DataFrame:
    """Score each row of a segment summary on four axes, where higher is always better."""

    def cap_score(score: str) -> str:
        # Avoid ``least``, which ignores nulls and would return 100 for a null score.
        return f"IF({score} > 100, 100D, {score})"

    scores = {
        "recency": "100 - "
        + cap_score(f"avg_recency / {double(scales.days_per_point)}"),
        "frequency": cap_score(f"avg_frequency * {double(scales.points_per_order)}"),
        "monetary": cap_score(f"avg_monetary / {double(scales.spend_per_point)}"),
        "aov": cap_score(f"avg_aov / {double(scales.order_value_per_point)}"),
    }
    return (
        union_by_name(summary, playbook.select("segment", "color"))
        .groupBy("segment")
        .agg(
            *aliased_exprs(
                **{
                    axis: round_binary(f"max({score})", 1)
                    for axis, score in scores.items()
                }
            ),
            *aliased_exprs(
                color=f"coalesce(max(color), '{FALLBACK_COLOR}')",
                size="max(customer_count)",
            ),
        )
        .filter("size > 0")
        .drop("size")
    )
