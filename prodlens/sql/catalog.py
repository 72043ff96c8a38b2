"""The six labelled SQL analytics queries, and a runner that reports each one's outcome.

Each query is a ``.sql`` file beside this module whose ``{users}``, ``{events}``, ... placeholders
are replaced by the registered view names. A failing query is reported and the rest still run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from importlib import resources

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from prodlens.config import DEFAULT_FUNNEL_STAGES
from prodlens.sql.views import ViewNames
from prodlens.functions.literals import literal_table
from prodlens.sources.workspace import shared_dir

log = logging.getLogger(__name__)

ENGAGEMENT_TIERS = ("Low engagement", "Medium engagement", "High engagement", "Power users")

# Labels in report order, with the file holding each query.
QUERY_FILES = (
    ("sql_funnel", "funnel.sql"),
    ("sql_cohort_retention", "cohort_retention.sql"),
    ("sql_ab_lift", "ab_lift.sql"),
    ("sql_adoption_retention", "adoption_retention.sql"),
    ("sql_engagement_quartiles", "engagement_quartiles.sql"),
    ("sql_time_to_activation", "time_to_activation.sql"),
)
PREVIEW_ROWS = 15
RESULT_SCHEMA = "label string, row_position int, fields array<struct<name: string, text_value: string, number_value: double>>"
ROW_ORDER = {
    "sql_cohort_retention": ["cohort_month", "week_number"],
    "sql_ab_lift": ["experiment_group"],
    "sql_adoption_retention": ["segment"],
}
# A column of names with an order of their own.
NAME_ORDER = {
    "sql_funnel": ("stage", DEFAULT_FUNNEL_STAGES),
    "sql_engagement_quartiles": ("segment", ENGAGEMENT_TIERS),
}


def row_order(label: str) -> list[F.Column]:
    """What the result rows of a query are numbered by."""
    if label in NAME_ORDER:
        column, order = NAME_ORDER[label]
        return [F.array_position(F.array(*map(F.lit, order)), F.col(column))]
    return [F.col(c) for c in ROW_ORDER.get(label, [])] or [F.lit(1)]


def query_text(label: str, names: ViewNames = ViewNames()) -> str:
    """The SQL of a labelled query with the view names filled in."""
    files = dict(QUERY_FILES)
    if label not in files:
        raise KeyError(f"unknown query label {label!r}")
    text = resources.files("prodlens.sql").joinpath(files[label]).read_text()
    return text.format(**names.mapping())


def run_query(spark: SparkSession, label: str, names: ViewNames = ViewNames()) -> DataFrame:
    return spark.sql(query_text(label, names))


@dataclass
class CatalogRun:
    """Per-query outcomes plus the preview rows of each successful query."""

    outcomes: DataFrame
    previews: dict[str, list[Row]] = field(default_factory=dict)


def run_catalog(spark: SparkSession, names: ViewNames = ViewNames(), labels=None) -> CatalogRun:
    """Run every labelled query; one row per query: label, query_order, succeeded, total_rows, error."""
    rows, previews = [], {}
    for order, (label, _) in enumerate(QUERY_FILES, start=1):
        if labels is not None and label not in labels:
            continue
        try:
            # Persisted so the count and the preview read one evaluation of the query.
            df = run_query(spark, label, names).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                total = df.count()
                previews[label] = df.limit(PREVIEW_ROWS).collect()
            finally:
                df.unpersist()
            rows.append((label, order, True, total, None))
        except Exception as exc:  # each query's failure is its own outcome
            log.warning("query %s failed: %s", label, exc)
            rows.append((label, order, False, None, f"{type(exc).__name__}: {exc}"))
    outcomes = literal_table(
        spark, rows, "label string, query_order int, succeeded boolean, total_rows bigint, error string")
    return CatalogRun(outcomes, previews)


def _as_fields(rows: DataFrame) -> list[F.Column]:
    """Each column as (name, text_value, number_value)."""
    fields = []
    for f in rows.schema.fields:
        text = isinstance(f.dataType, StringType)
        fields.append(F.struct(
            F.lit(f.name).alias("name"), (F.col(f.name) if text else F.lit(None).cast("string")).alias("text_value"),
            (F.lit(None) if text else F.col(f.name)).cast("double").alias("number_value")))
    return fields


def result_rows(spark: SparkSession, names: ViewNames = ViewNames()) -> DataFrame:
    """(label, row_position, fields) for every row that the labelled queries return.

    A failing query is logged and adds no rows.
    """
    shared_dir(spark)
    out = literal_table(spark, [], RESULT_SCHEMA)
    for label, _ in QUERY_FILES:
        try:
            rows = run_query(spark, label, names)
            position = F.row_number().over(Window.orderBy(*row_order(label)))
            out = out.unionByName(rows.select(F.lit(label).alias("label"), position.alias("row_position"), F.array(*_as_fields(rows)).alias("fields")).checkpoint())
        except Exception as exc:  # the other queries still run
            log.warning("query %s failed: %s", label, exc)
    return out
