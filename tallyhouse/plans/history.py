"""Transaction category history (SCD Type 2) for reproducible point-in-time reports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct, when

from tallyhouse.functions.months import month_label
from tallyhouse.model import INT, LONG, TEXT, TIME, schema
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import semi_join_filter, skew_safe_join
from tallyhouse.operators.numbering import number_rows, number_rows_within_groups
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.updates import insert_missing, revise

PERIOD_SCHEMA = schema(
    id=LONG,
    version=INT,
    household_id=LONG,
    category=TEXT,
    valid_from=TIME,
    valid_to=TIME,
    review_id=LONG,
)
_STORED_PERIOD_SCHEMA = schema(PERIOD_SCHEMA, month=TEXT)


class CategoryHistory:
    """History with one row per transaction and category validity period, partitioned by month.

    Version 1 holds the category the transaction was first added with and has a null ``valid_from``.
    ``valid_to`` is exclusive, and null for the current period. All reviews are stored too, because
    one that has no effect now may start a period once an earlier review, or its transaction,
    arrives late. This makes batches idempotent and order-independent.
    """

    def __init__(self, outputs: Outputs):
        self._outputs = outputs

    def add_transactions(self, ledger: DataFrame) -> None:
        """Initialise history for ledger rows that have none, using their current category."""
        periods = self._periods()
        reviews = self._reviews()
        new_rows = ledger.select(
            "id", "household_id", month_label("date").alias("month"), "category"
        )
        new_rows = new_rows.join(
            periods.read_or_empty().filter("version = 1"), "id", "anti"
        )
        if reviews.version:
            periods.append(
                build_category_periods(materialize(new_rows), reviews.read())
            )
        else:
            periods.append(
                new_rows.withColumn("version", lit(1)).to(_STORED_PERIOD_SCHEMA)
            )

    def add_reviews(self, batch: DataFrame) -> None:
        """Rebuild history for the transactions reviewed in ``batch``, writing only changed periods."""
        periods = self._periods()
        reviews = self._reviews()
        insert_missing(reviews, batch, ["review_id"], owner="transaction_id")
        filter_reviewed = semi_join_filter(
            batch.select(col("transaction_id").alias("id")), "id"
        )
        existing = materialize(filter_reviewed(periods.read_or_empty()))
        initial_versions = existing.filter("version = 1").select(
            "id", "household_id", "month", "category"
        )
        related_reviews = filter_reviewed(
            reviews.read().withColumn("id", col("transaction_id"))
        )
        revise(
            periods,
            existing,
            build_category_periods(initial_versions, related_reviews),
            ["month", "id", "version"],
        )

    def read(self) -> DataFrame:
        """Return all validity periods."""
        return self._periods().read().select(*PERIOD_SCHEMA.names)

    def ledger_as_of(self, ledger: DataFrame, as_of: datetime) -> DataFrame:
        """Return ``ledger`` as categorised at ``as_of`` (UTC). Rows without history are unchanged."""
        as_of_utc = (
            as_of.astimezone(UTC).replace(tzinfo=None) if as_of.tzinfo else as_of
        )
        as_of_col = lit(as_of_utc.isoformat()).cast(TIME)
        has_started = isnull("valid_from") | (col("valid_from") <= as_of_col)
        not_expired = isnull("valid_to") | (col("valid_to") > as_of_col)
        snapshot = (
            self.read()
            .filter(has_started & not_expired)
            .select("id", struct("category").alias("_then"))
        )
        category = when(isnull("_then"), col("category")).otherwise(
            col("_then.category")
        )
        return (
            ledger.join(snapshot, "id", "left")
            .withColumn("category", category)
            .drop("_then")
        )

    def _periods(self) -> StoredTable:
        return self._outputs.table(
            "category_history/periods", _STORED_PERIOD_SCHEMA, "month"
        )

    def _reviews(self) -> StoredTable:
        review_schema = SCHEMAS["category_reviews"]
        return self._outputs.table(
            "category_history/reviews", review_schema, "reviewed_at"
        )


def build_category_periods(
    initial_versions: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build periods from each transaction's ``id``, household, month and initial ``category``.

    Among reviews with the same timestamp, the highest ``review_id`` takes precedence. A review with
    a null category restores the initial one. Consecutive events are self-joined on row numbers from
    a range sort rather than using a window, so one transaction's reviews need not fit in one task.
    """
    effective_reviews = reviews.groupBy(
        col("transaction_id").alias("id"), col("reviewed_at").alias("valid_from")
    ).agg(
        F.max("review_id").alias("review_id"),
        max_by("category", "review_id").alias("label"),
    )
    review_events = skew_safe_join(effective_reviews, initial_versions, ["id"])
    review_events = review_events.withColumn(
        "category", coalesce("label", "category")
    ).drop("label")

    events = number_rows(
        union_all([initial_versions, review_events]), ["id", "valid_from"], "place"
    )
    previous_events = events.select("id", "category", (col("place") + 1).alias("place"))
    changes = skew_safe_join(events, previous_events, previous_events.columns, "anti")
    periods = number_rows_within_groups(changes, ["id"], ["place"], "version")
    period_ends = periods.select(
        "id", (col("version") - 1).alias("version"), col("valid_from").alias("valid_to")
    )
    return skew_safe_join(periods, period_ends, ["id", "version"], "left").to(
        _STORED_PERIOD_SCHEMA
    )
