"""Screening of new statements with models previously trained on the ledger.

Training and screening share only a model directory, so screening needs neither ledger nor reviews.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.functions.predicates import is_uncategorized
from tallyhouse.learning import categorizer, outliers
from tallyhouse.model import DEFAULT_WINDOW, TRANSACTION_KEY, DateWindow
from tallyhouse.operators.cleaning import clean_transactions
from tallyhouse.operators.frames import union_all
from tallyhouse.plans import loading
from tallyhouse.rules.categorizing import categorize
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

REVIEW_QUEUE_TABLE = "review_queue"


def save_models(
    ledger: DataFrame, reviews: DataFrame, purchase_history: DataFrame, models: Outputs
) -> None:
    """Fit and save the categoriser and the outlier baselines.

    The categoriser is trained on ``ledger`` and ``reviews``, the baselines on ``purchase_history``.
    """
    fitted_models = {
        categorizer.MODEL_TABLE: categorizer.train(ledger, reviews),
        outliers.BASELINES_TABLE: outliers.fit_baselines(purchase_history),
    }
    for name, model in fitted_models.items():
        models.table(name).replace(model)
        log.info("saved %s", models.path(name))


def screen_statements(
    parsed_lines: DataFrame,
    rules: DataFrame,
    models: Outputs,
    outputs: Outputs,
    window: DateWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Overwrite ``review_queue`` with the transactions in ``parsed_lines`` that need manual review.

    Outlier purchases include their ``baseline`` and ``score``. Transactions that match no rule
    include a ``suggested_category`` and its ``confidence``. Unparseable lines are quarantined.
    Raises an error before writing anything if ``models`` lacks the categoriser or the baselines.
    """
    model = models.table(categorizer.MODEL_TABLE).read()
    baselines = models.table(outliers.BASELINES_TABLE).read()
    parsed_lines = loading.materialize_parsed_lines(parsed_lines)
    loading.quarantine(parsed_lines, "screening", outputs)

    scored = outliers.with_outlier_scores(
        categorize(clean_transactions(parsed_lines, window), rules), baselines
    )
    is_outlier = col("score") > outliers.MIN_SCORE
    outlier_cols = [
        when(is_outlier, col(name)).alias(name) for name in ("baseline", "score")
    ]
    queue = materialize(
        scored.filter(is_outlier | is_uncategorized()).select(
            *TRANSACTION_KEY, "category", *outlier_cols, "transaction_type"
        )
    )
    suggestions = categorizer.with_predictions(queue.filter(is_uncategorized()), model)
    suggestions = suggestions.withColumnRenamed(
        "predicted_category", "suggested_category"
    )
    queue = union_all([suggestions, queue.filter(~is_uncategorized())]).drop(
        "transaction_type"
    )
    saved = outputs.save(REVIEW_QUEUE_TABLE, queue)
    log.info(
        "saved %s and %s",
        outputs.path(REVIEW_QUEUE_TABLE),
        outputs.path("quarantine/screening"),
    )
    return saved
