"""A multilayer perceptron classifier for labelled feature rows, built as an MLlib pipeline."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import IndexToString, RobustScaler, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("_vector", array_to_vector("features"))


def fit_dense_classifier(
    df: DataFrame,
    n_features: int,
    hidden_sizes: Sequence[int] = (16,),
    max_iter: int = 30,
    seed: int = 0,
) -> PipelineModel:
    """Train on rows with a string ``label`` and finite ``features``, scaled by median and interquartile range."""
    vectors = _with_vector(df)
    indexer = StringIndexer(
        inputCol="label", outputCol="_class", stringOrderType="alphabetAsc"
    ).fit(vectors)
    if not indexer.labels:
        raise ValueError("There are no labelled rows to train on")
    scaler = RobustScaler(inputCol="_vector", outputCol="_scaled", withCentering=True)
    classifier = MultilayerPerceptronClassifier(
        featuresCol="_scaled",
        labelCol="_class",
        layers=[n_features, *hidden_sizes, max(len(indexer.labels), 2)],
        maxIter=max_iter,
        seed=seed,
    )
    label_decoder = IndexToString(
        inputCol=classifier.getPredictionCol(),
        outputCol="predicted",
        labels=indexer.labels,
    )
    model = Pipeline(stages=[scaler, classifier]).fit(indexer.transform(vectors))
    return PipelineModel([*model.stages, label_decoder])


def score_rows(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``predicted`` label to rows with finite ``features``."""
    return model.transform(_with_vector(df)).select(*df.columns, "predicted")
