"""Jobs that train and apply classifiers for 28x28 greyscale images. Test images never affect a model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.models.image_classifier import (
    HISTORY_METRICS,
    ClassifierSettings,
    ImageClassifier,
    classify,
    fit_image_classifier,
    filter_known_labels,
)
from tidecast.models.settings import parse_settings
from tidecast.models.training import write_history
from tidecast.operators.classification import decode_labels
from tidecast.plans.images import read_valid_images
from tidecast.session import checkpoint_to_shared_folder
from tidecast.sources.delimited import write_predictions
from tidecast.sources.labels import read_label_dictionary
from tidecast.sources.model_store import copy_model
from tidecast.sources.tables import read_table
from tidecast.sources.workspace import Location, open_workspace

GARMENT_CLASSIFIER_SETTINGS = ClassifierSettings()
DIGIT_CLASSIFIER_SETTINGS = ClassifierSettings(
    filters=(),
    kernels=(),
    hidden=(128, 64),
    deviation=1.0,
    momentum=0.9,
    batch_size=100,
    shards=4,
)


def _read_images(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    settings: ClassifierSettings,
    workspace: Location,
) -> DataFrame:
    shape = {"height": settings.side, "width": settings.side, "channels": 1}
    valid_images = read_valid_images(
        spark, data_dir, dataset, workspace / "unusable", **shape
    )
    return valid_images.select("image_id", "split", "pixels", "label")


def _split_train_test(images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test splits, checkpointed so that images are not revalidated on every training pass."""
    images = checkpoint_to_shared_folder(images)
    return images.filter(F.col("split") == "train"), checkpoint_to_shared_folder(
        images.filter(F.col("split") == "test")
    )


def _train_classifier(
    initial_model: ImageClassifier,
    train_df: DataFrame,
    workspace: Location,
    held_out: DataFrame | None = None,
) -> ImageClassifier:
    model, history = fit_image_classifier(
        train_df, initial_model, workspace / "checkpoints", held_out
    )
    write_history(history, HISTORY_METRICS, workspace / "history")
    model.save(workspace / "model")
    return ImageClassifier.load(workspace / "model")


def _load_stored_classifier(
    spark: SparkSession, data_dir: str, settings: ClassifierSettings
) -> ImageClassifier:
    return ImageClassifier.from_table(
        read_table(spark, data_dir, "model_weights"), "garment_cnn", settings
    )


def garment_classifier_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hyperparameters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Train a convolutional network on the garment images and classify the test images with it.

    Writes ``unusable``, ``checkpoints``, ``history`` (with the test accuracy per epoch) and ``model``.
    """
    settings = parse_settings(GARMENT_CLASSIFIER_SETTINGS, hyperparameters)
    workspace = open_workspace(spark, output, "garment_classifier_training")
    train_df, test_df = _split_train_test(
        _read_images(spark, data_dir, "garment", settings, workspace)
    )
    model = _train_classifier(
        ImageClassifier.untrained(settings), train_df, workspace, held_out=test_df
    )
    label_dictionary = read_label_dictionary(spark, data_dir, "garment")
    return decode_labels(
        classify(test_df, model).drop("probability"),
        label_dictionary,
        {"predicted": "predicted_name"},
    )


def digit_classifier_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hyperparameters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Train a dense network on the digit images and classify the test images with its deployed copy.

    Writes ``unusable``, ``checkpoints``, ``history``, ``model`` and a copy of the model in ``serving``.
    """
    settings = parse_settings(DIGIT_CLASSIFIER_SETTINGS, hyperparameters)
    workspace = open_workspace(spark, output, "digit_classifier_training")
    train_df, test_df = _split_train_test(
        _read_images(spark, data_dir, "digit", settings, workspace)
    )
    _train_classifier(ImageClassifier.untrained(settings), train_df, workspace)
    copy_model(workspace / "model", workspace / "serving")
    return classify(test_df, ImageClassifier.load(workspace / "serving")).drop(
        "probability"
    )


def stored_cnn_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify every garment image with the pretrained ``garment_cnn``.

    Writes ``unusable``, and ``predictions`` as text with one class per line in ``image_id`` order.
    """
    workspace = open_workspace(spark, output, "stored_cnn_scoring")
    model = _load_stored_classifier(spark, data_dir, GARMENT_CLASSIFIER_SETTINGS)
    predictions = checkpoint_to_shared_folder(
        classify(
            _read_images(spark, data_dir, "garment", model.settings, workspace), model
        )
    )
    write_predictions(predictions, ["image_id"], "predicted", workspace / "predictions")
    return predictions


def classifier_fine_tuning(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hyperparameters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fine-tune the pretrained ``garment_cnn``, and classify the labelled test images before and after.

    Writes ``unusable``, ``checkpoints``, ``history`` and the tuned ``model``; the pretrained model is not modified.
    """
    workspace = open_workspace(spark, output, "classifier_fine_tuning")
    base_model = _load_stored_classifier(
        spark, data_dir, parse_settings(GARMENT_CLASSIFIER_SETTINGS, hyperparameters)
    )
    train_df, test_df = _split_train_test(
        _read_images(spark, data_dir, "garment", base_model.settings, workspace)
    )
    tuned_model = _train_classifier(base_model, train_df, workspace)
    labelled_df = filter_known_labels(test_df, base_model.settings)
    before_df = classify(labelled_df, base_model).select(
        "image_id", "label", F.col("predicted").alias("predicted_before")
    )
    after_df = classify(labelled_df, tuned_model).select(
        "image_id", F.col("predicted").alias("predicted_after")
    )
    # Force a sort-merge join: Spark estimates the predictions' size from the compressed images,
    # and would otherwise collect them all for a broadcast join.
    return before_df.join(after_df.hint("merge"), "image_id")
