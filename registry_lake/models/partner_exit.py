"""Predict the probability that a partner leaves a company by the next snapshot."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    floor,
    lead,
    log2,
    try_divide,
    when,
)

from registry_lake.models.common import (
    constant_model,
    fit_token_model,
    tokens,
    deduplicate_with_weights,
)
from registry_lake.operators.snapshots import snapshot_calendar
from registry_lake.rules import DEFAULT_RULES
from registry_lake.schemas import PARTNER_KEY, SNAPSHOT_TIMESTAMP

_SCORE_STEPS = 100_000


def with_exit_labels(partner_history: DataFrame) -> DataFrame:
    """Add ``exited`` and ``split``, dropping the latest snapshot and using the second-latest as the test set."""
    next_snapshot = col("next_stamp")
    next_seen = lead(SNAPSHOT_TIMESTAMP).over(
        Window.partitionBy(*PARTNER_KEY).orderBy(SNAPSHOT_TIMESTAMP)
    )
    split = when(col("later_snapshots") == 1, "test").otherwise("train")
    with_calendar = partner_history.join(
        snapshot_calendar(partner_history), SNAPSHOT_TIMESTAMP
    )
    labelled = with_calendar.withColumns(
        {"exited": ~next_seen.eqNullSafe(next_snapshot), "split": split}
    )
    return labelled.filter(next_snapshot.isNotNull())


def _with_features(partners: DataFrame) -> DataFrame:
    tenure_years = (
        datediff(col(SNAPSHOT_TIMESTAMP).cast("date"), "data_entrada_sociedade")
        / 365.25
    )
    features = tokens(
        kind=col("tipo_socio"),
        role=col("codigo_qualificacao_socio"),
        age=col("faixa_etaria"),
        tenure=when(tenure_years < 1, -1).otherwise(floor(log2(tenure_years))),
        foreign=DEFAULT_RULES.is_foreign(col("pais")),
        representative=col("qualificacao_representante"),
    )
    return partners.withColumn("tokens", features)


def train(labelled: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the snapshots that precede the test snapshot."""
    train_df = _with_features(labelled.filter(col("split") == "train"))
    examples = deduplicate_with_weights(
        train_df.withColumn("label", col("exited").cast("double"))
    )
    if examples.select("label").distinct().count() < 2:
        return constant_model("0.5D")
    return fit_token_model(
        examples,
        LogisticRegression(regParam=0.002, standardization=False, maxIter=20),
        width=1 << 12,
    )


def score(model: PipelineModel, partners: DataFrame) -> DataFrame:
    """Add an ``exit_score`` column to silver partner rows."""
    scored = model.transform(_with_features(partners))
    exit_probability = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else col("predicted")
    )
    return scored.select(*partners.columns, exit_probability.alias("exit_score"))


def evaluate(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that an exit scores higher than a non-exit, with ties counting as half.

    Scores are bucketed to five decimal places, which bounds the number of rows in the cumulative sum window.
    """
    positives = col("exiting")
    negatives = col("staying")
    buckets = scored.groupBy(floor(col("exit_score") * _SCORE_STEPS).alias("step")).agg(
        count_if("exited").alias("exiting"), count_if(~col("exited")).alias("staying")
    )
    negatives_below = F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
    return buckets.withColumn("wins", positives * negatives_below).agg(
        F.sum(positives).alias("exiting_rows"),
        F.sum(negatives).alias("staying_rows"),
        try_divide(
            F.sum("wins"), F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("area_under_roc"),
    )
