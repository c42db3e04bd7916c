"""Mine a short list of interpretable rules that identify segments with high delivery failure rates.

A rule is a conjunction of conditions, such as ``product_category = Furniture and order_value >= 100``. Rules are found
by sequential covering: count every observed conjunction, select the most statistically significant, remove its orders
and repeat on the rest. The rules therefore read like an if / else-if chain and cover no order twice.
"""

import math
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    month,
    try_divide,
    when,
)

from orderlens.functions.dates import (
    WEEKDAY_NAMES,
    day_literal,
    month_start,
    weekday_number,
)
from orderlens.functions.money import percent, to_dollars
from orderlens.operators.joins import join_lookup
from orderlens.operators.tally import aggregate_measures
from orderlens.sources.scratch import Scratch
from orderlens.sources.tables import create_small_dataframe

# Lower bounds on order value, in dollars, that a rule can use.
VALUE_THRESHOLDS = (25, 50, 100, 250)
_COUNT_COLUMNS = ("orders", "failures", "failed_cents")
_ATTRIBUTES = (
    "product_category",
    "payment_method",
    "weekday",
    "month",
    "month_of_year",
    "history",
    "value_from",
)
_HISTORY_LABELS = (
    "first day as a customer",
    "earlier orders, none failed",
    "an earlier delivery failed",
)


def _cells(orders: DataFrame, scratch: Scratch) -> DataFrame:
    """Aggregate orders by all rule attributes. Customer history uses only days before the order date."""
    failure_date = when(col("delivered") == 0, col("order_date"))
    customers = orders.groupBy("customer_id").agg(
        F.count("*").alias("size"),
        F.min("order_date").alias("first_order"),
        F.min(failure_date).alias("first_failure"),
    )
    history = (
        when(col("first_failure") < col("order_date"), 2)
        .when(col("first_order") < col("order_date"), 1)
        .otherwise(0)
    )
    value_bucket = greatest(
        lit(0),
        *[
            when(col("order_value") >= threshold, threshold)
            for threshold in VALUE_THRESHOLDS
        ],
    )
    derived_columns = {
        "weekday": weekday_number(),
        "month": month_start(),
        "history": history,
        "value_step": value_bucket,
    }
    enriched = join_lookup(
        orders, scratch.keep(customers), ["customer_id"], "size"
    ).withColumns(derived_columns)
    group_keys = ["product_category", "payment_method", *derived_columns]
    return scratch.keep(
        aggregate_measures(enriched, *group_keys).select(
            *group_keys, month("month").alias("month_of_year"), *_COUNT_COLUMNS
        )
    )


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _generate_candidate_rules(counts: DataFrame, max_conditions: int) -> DataFrame:
    """Return partial counts per candidate rule, with null for unconstrained attributes. Callers must sum them."""
    columns = {name: col(name) for name in _ATTRIBUTES}
    grouping_sets = [
        [columns[name] for name in subset]
        for size in range(1, max_conditions + 1)
        for subset in combinations(_ATTRIBUTES, size)
        if not {"month", "month_of_year"} <= set(subset)
    ]
    grouped = (
        counts.withColumnRenamed("value_step", "value_from")
        .groupingSets(grouping_sets, *_ATTRIBUTES)
        .agg(*_sum_aggregates())
    )
    # An order satisfies the threshold of its own value bucket and every lower threshold.
    thresholds_met = F.filter(
        lit(list(VALUE_THRESHOLDS)), lambda threshold: threshold <= col("value_from")
    )
    thresholds = when(col("value_from").isNull(), array("value_from")).otherwise(
        thresholds_met
    )
    return grouped.withColumn("value_from", explode(thresholds))


def _log_likelihood_gain(remaining_orders: int, remaining_failures: int) -> Column:
    """Return the log-likelihood gain from separate failure rates for a candidate and the other remaining orders."""

    def log_likelihood(orders: int | str, failures: int | str) -> str:
        outcomes = (f"({failures})", f"({orders} - ({failures}))")
        return " + ".join(
            f"if({count} > 0, {count} * ln({count} / ({orders})), 0)"
            for count in outcomes
        )

    matched = log_likelihood("orders", "failures")
    unmatched = log_likelihood(
        f"{remaining_orders} - orders", f"{remaining_failures} - failures"
    )
    return expr(
        f"{matched} + {unmatched} - ({log_likelihood(remaining_orders, remaining_failures)})"
    )


def _rule_conditions(rule: Row) -> dict:
    return {name: rule[name] for name in _ATTRIBUTES if rule[name] is not None}


def _rule_predicate(rule: Row) -> Column:
    def build_condition(name: str, value) -> Column:
        if name == "value_from":
            return col("value_step") >= value
        return col(name) == (day_literal(value) if name == "month" else value)

    return reduce(
        and_,
        [
            build_condition(name, value)
            for name, value in _rule_conditions(rule).items()
        ],
    )


def _describe_rule(rule: Row) -> str:
    formatters = {
        "product_category": 'product_category = "{}"'.format,
        "payment_method": 'payment_method = "{}"'.format,
        "weekday": lambda index: f"weekday = {WEEKDAY_NAMES[index]}",
        "month": lambda first_day: f"month = {first_day.isoformat()[:7]}",
        "month_of_year": "month_of_year = {}".format,
        "history": lambda index: f"customer_history = {_HISTORY_LABELS[index]}",
        "value_from": "order_value >= {}".format,
    }
    return " and ".join(
        formatters[name](value) for name, value in _rule_conditions(rule).items()
    )


def _build_report(
    orders: DataFrame, segments: list[tuple], total_orders: int, total_failures: int
) -> DataFrame:
    schema = "rule_number int, rule string, orders bigint, failures bigint, failed_cents bigint"
    rows = [
        (rule_number, *segment) for rule_number, segment in enumerate(segments, start=1)
    ]
    return create_small_dataframe(orders.sparkSession, rows, schema).select(
        "rule_number",
        "rule",
        col("orders").alias("total_orders"),
        col("failures").alias("failed_deliveries"),
        percent("failures", "orders").alias("failure_rate_pct"),
        try_divide(
            col("failures") / col("orders") * total_orders, lit(total_failures)
        ).alias("lift"),
        percent("failures", lit(total_failures).cast("bigint")).alias(
            "share_of_failures_pct"
        ),
        to_dollars("failed_cents").alias("revenue_at_risk"),
    )


def failure_root_cause_segments(
    orders: DataFrame,
    max_rules: int = 8,
    max_conditions: int = 3,
    min_orders: int = 30,
    min_lift: float = 2.5,
) -> DataFrame:
    """The rules in the order in which they apply, then a last row for all other orders, with exact figures for each.

    A rule needs ``min_orders`` orders that fail ``min_lift`` times as often as the orders not yet covered, and more
    evidence than the luckiest of so many candidates would show by chance. ``lift`` compares with all orders.
    """
    with Scratch(orders.sparkSession) as scratch:
        counts = _cells(orders, scratch)
        totals = remaining = [
            count or 0 for count in counts.agg(*_sum_aggregates()).first()
        ]
        candidates = scratch.keep(
            _generate_candidate_rules(counts, max_conditions)
            .groupBy(*_ATTRIBUTES)
            .agg(*_sum_aggregates())
            .filter(col("orders") >= min_orders)
        )
        significance_threshold = math.log(100 * (candidates.count() + 1))
        num_conditions = sum(col(name).isNotNull().cast("int") for name in _ATTRIBUTES)
        segments = []
        while len(segments) < max_rules and remaining[1]:
            rule = (
                candidates.filter(
                    col("failures")
                    >= col("orders") * (min_lift * remaining[1] / remaining[0])
                )
                .withColumn(
                    "evidence", _log_likelihood_gain(remaining[0], remaining[1])
                )
                .filter(col("evidence") > significance_threshold)
                .orderBy(desc("evidence"), num_conditions, *_ATTRIBUTES)
                .first()
            )
            if rule is None:
                break
            segments.append(
                (_describe_rule(rule), *[rule[name] for name in _COUNT_COLUMNS])
            )
            remaining = [
                count - rule[name]
                for count, name in zip(remaining, _COUNT_COLUMNS, strict=True)
            ]
            # Update candidate counts incrementally: expand only the newly covered rows and subtract them.
            deltas = counts.filter(_rule_predicate(rule)).withColumns(
                {name: -col(name) for name in _COUNT_COLUMNS}
            )
            counts = counts.filter(~_rule_predicate(rule))
            updated = (
                candidates.unionByName(
                    _generate_candidate_rules(deltas, max_conditions)
                )
                .groupBy(*_ATTRIBUTES)
                .agg(*_sum_aggregates())
            )
            candidates = scratch.keep(updated.filter(col("orders") >= min_orders))
    if remaining[0]:
        segments.append(("all other orders", *remaining))
    return _build_report(orders, segments, totals[0], totals[1])
