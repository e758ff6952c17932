"""Shared model utilities: token features, the train/test split and model persistence.

Each row's features are an array of string ``tokens``, hashed into a fixed-width vector. Feature hashing needs no
vocabulary and no special handling of null or unseen values.
"""

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    desc,
    lit,
    regexp_replace,
    substring,
    trim,
    try_element_at,
    upper,
    when,
)

from registry_lake.session import run_concurrently
from registry_lake.storage.files import Folder
from registry_lake.storage.results import latest_version_path, new_version_path
from registry_lake.storage.scratch import Scratch, materialize

log = logging.getLogger(__name__)


def tokens(**features: Column) -> Column:
    """Build an array with one ``name=value`` token per feature. A null value yields just the name."""
    return array(
        *(
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in features.items()
        )
    )


def tokenize_name(name: Column) -> Column:
    """Split a name into uppercase ASCII words without punctuation, so that S.A., S/A and sa yield the same token."""
    return F.split(trim(upper(regexp_replace(name, "[^A-Za-z0-9 ]", ""))), " +")


def word_from_end(words: Column, position: int) -> Column:
    """Return the word at a 1-based ``position`` from the end of a name, where the legal form appears."""
    return try_element_at(words, lit(-position))


def with_split(companies: DataFrame, label: Column) -> DataFrame:
    """Add ``label`` and ``split`` columns, holding out 20% of labelled companies by the last digit of their cnpj."""
    is_test = substring("cnpj", -1, 1).isin("0", "1")
    split = when(label.isNull(), "unlabelled").when(is_test, "test").otherwise("train")
    return companies.withColumns({"label": label, "split": split})


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(col("split") == split)


def deduplicate_with_weights(
    examples: DataFrame, columns: Sequence[str] = ("tokens", "label")
) -> DataFrame:
    """Deduplicate examples, keeping their count as ``weight``. The fit is equivalent, and each pass is much faster."""
    return materialize(
        examples.groupBy(*columns).agg(count("*").cast("double").alias("weight"))
    )


def constant_model(value: str) -> PipelineModel:
    """Build a fallback model that outputs a SQL constant as ``predicted``, for when training data is insufficient."""
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {value} AS predicted FROM __THIS__")]
    )


def fit_token_model(
    examples: DataFrame, estimator: Estimator, width: int
) -> PipelineModel:
    """Fit an estimator on weighted examples, with their tokens hashed into ``width`` features."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=width, binary=True
    )
    model = estimator.setWeightCol("weight").fit(hashing_tf.transform(examples))
    if isinstance(model, LogisticRegressionModel) and model.numClasses <= 2:
        # A binary model's training summary references the session, which Spark 4.1 cannot serialise to executors
        # once it has observed metrics. Saving and reloading the model drops the summary.
        with Scratch(examples.sparkSession) as scratch:
            path = scratch.new_path()
            model.save(path)
            model = LogisticRegressionModel.load(path)
    return PipelineModel([hashing_tf, model])


def fit_classifier(examples: DataFrame, width: int, fallback: str) -> PipelineModel:
    """Fit a logistic regression that outputs one of the examples' string labels as ``predicted``."""
    examples = deduplicate_with_weights(examples)
    if examples.isEmpty():
        return constant_model(fallback)
    label_indexer = StringIndexer(
        inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
    ).fit(examples)
    estimator = LogisticRegression(
        labelCol="class", regParam=0.001, standardization=False, maxIter=20
    )
    model = fit_token_model(label_indexer.transform(examples), estimator, width)
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
    )
    return PipelineModel([*model.stages, label_converter])


def accuracy(scored: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Compute the test accuracy of the model and of a baseline that predicts the training set's majority class."""
    label_counts = filter_split(scored, "train").groupBy(label_col).count()
    majority_class = (
        label_counts.orderBy(desc("count"), label_col)
        .limit(1)
        .select(label_col)
        .scalar()
    )
    return (
        filter_split(scored, "test")
        .withColumn("commonest", majority_class)
        .agg(
            count("*").alias("test_rows"),
            avg((col(prediction_col) == col(label_col)).cast("int")).alias("accuracy"),
            avg((col("commonest") == col(label_col)).cast("int")).alias(
                "baseline_accuracy"
            ),
        )
    )


def save_model(model: PipelineModel, evaluation: DataFrame, folder: str) -> None:
    """Save a model and its single-row evaluation as a new version, and log the evaluation."""
    spark = evaluation.sparkSession
    version_dir = Folder(spark, new_version_path(folder))
    evaluation_path = version_dir.child("evaluation")
    run_concurrently(
        spark,
        lambda: model.save(version_dir.child("model")),
        lambda: evaluation.write.parquet(evaluation_path),
    )
    version_dir.touch("_SUCCESS")
    log.info(
        "Saved %s: %s",
        version_dir.uri,
        spark.read.schema(evaluation.schema).parquet(evaluation_path).first().asDict(),
    )


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model version from a folder, ready to ``score`` later loads."""
    return PipelineModel.load(f"{latest_version_path(spark, folder)}/model")


def load_evaluation(spark: SparkSession, folder: str) -> dict:
    """Load the evaluation metrics of the latest model version in a folder."""
    return (
        spark.read.parquet(f"{latest_version_path(spark, folder)}/evaluation")
        .first()
        .asDict()
    )
