"""Jobs that validate, preprocess and classify decoded images."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.values import integer_divide
from tidecast.models.model_file import distribute_network
from tidecast.operators import images, splits
from tidecast.operators.classification import decode_labels, top_k_classes
from tidecast.operators.skew import repartition_small_scan
from tidecast.session import checkpoint_to_shared_folder
from tidecast.sources.labels import read_label_dictionary
from tidecast.sources.model_store import load_tensors
from tidecast.sources.tables import read_table
from tidecast.sources.workspace import Location, open_workspace

PHOTO_NET_SHAPES = {"out_w": (100, 147), "out_b": (100,)}
PHOTO_NET_BLOCK = 32
# Keep row groups small: a resized photo is about 1 MB, and Parquet is read one row group at a time.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "32"}


def read_valid_images(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    quarantine: Location | None,
    **shape: int,
) -> DataFrame:
    """Read a dataset's valid images of the given shape, partitioned to use all cores.

    Invalid images are written to ``quarantine``, if set.
    """
    dataset_df = read_table(spark, data_dir, "images").filter(
        F.col("dataset") == dataset
    )
    valid_df, invalid_df = images.split_valid_images(dataset_df, **shape)
    if quarantine:
        quarantine.store(invalid_df)
    return repartition_small_scan(valid_df, "image_id")


def image_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each image's shape, pixel range and label, and return its ``status``.

    Writes ``images`` in a single pass: 'ok' and 'unlabelled' images go to the ``verdict=accepted`` partition,
    and the rest to ``verdict=quarantined``.
    """
    workspace = open_workspace(spark, output, "image_validation")
    status_df = images.with_status(
        read_table(spark, data_dir, "images"), read_label_dictionary(spark, data_dir)
    )
    verdict = F.when(F.col("status").isin("ok", "unlabelled"), "accepted").otherwise(
        "quarantined"
    )
    with (workspace / "images").new_version() as folder:
        status_df.withColumn("verdict", verdict).write.partitionBy("verdict").parquet(
            folder.path
        )
    return (
        spark.read.schema(status_df.schema)
        .parquet(folder.path)
        .select("image_id", "dataset", "split", "status")
    )


def assign_batches(
    spark: SparkSession, data_dir: str, size: int = 256, epochs: int = 10, seed: int = 0
) -> DataFrame:
    """Assign mini-batches per dataset and split: reshuffled each epoch for 'train', otherwise in ID order."""
    images_df = read_table(spark, data_dir, "images").select(
        "image_id", "dataset", "split"
    )
    is_training = F.col("split") == "train"
    batches_df = splits.assign_batches(
        images_df, ["dataset", "split"], "image_id", size, epochs, is_training, seed
    )
    return batches_df.select(
        "image_id", "epoch", "dataset", "split", "batch_no", "slot"
    )


def normalize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid grayscale and color images to normalized per-channel planes for model input."""
    planes_df = images.normalize(
        repartition_small_scan(read_table(spark, data_dir, "images"), "image_id")
    )
    return planes_df.select("image_id", "channel", "height", "width", "plane")


def center_crop_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center-crop each valid photo to 224x224 pixels. Smaller photos are not padded."""
    cropped_df = images.center_crop(
        read_valid_images(spark, data_dir, "photo", None, channels=3)
    )
    return cropped_df.select(
        "image_id", "top_offset", "left_offset", "height", "width", "pixels"
    )


def resize_photos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resize photos to a short side of 256 pixels and return the row and column means of the stored result.

    Writes ``resized`` and ``malformed``.
    """
    workspace = open_workspace(spark, output, "resize_photos")
    photos_df = read_valid_images(
        spark, data_dir, "photo", workspace / "malformed", channels=3
    )
    means_df = images.row_and_column_means(
        (workspace / "resized").store(
            images.resize(photos_df), **_SMALL_ROW_GROUP_OPTIONS
        )
    )
    return means_df.select(
        "image_id", "channel", "height", "width", "row_means", "column_means"
    )


def _top_five_class_names(logits_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    return decode_labels(
        top_k_classes(logits_df, "image_id", 5), labels_df, {"class_no": "class_name"}
    )


def _block_means(batch: np.ndarray) -> np.ndarray:
    block_dims = (images.CROP_SIDE // PHOTO_NET_BLOCK, PHOTO_NET_BLOCK)
    return (
        batch.reshape(len(batch), -1, *block_dims, *block_dims)
        .mean(axis=(3, 5))
        .reshape(len(batch), -1)
    )


def photo_top_five_tagging(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each photo's top five classes with the stored ``photo_net`` model. Writes ``malformed``."""
    workspace = open_workspace(spark, output, "photo_top_five_tagging")
    model = load_tensors(
        read_table(spark, data_dir, "model_weights"), "photo_net", PHOTO_NET_SHAPES
    )

    def predict_logits(batch: np.ndarray) -> np.ndarray:
        return _block_means(batch) @ model["out_w"].T + model["out_b"]

    photos_df = read_valid_images(
        spark, data_dir, "photo", workspace / "malformed", channels=3
    )
    return _top_five_class_names(
        images.score_photos(photos_df, predict_logits),
        read_label_dictionary(spark, data_dir, "photo"),
    )


def _tag_photos_with_weights_table(
    spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    """Predict each photo's top five classes by joining its block means to the ``photo_net`` weights."""
    workspace = open_workspace(spark, output, "photo_tagging")
    tensors_df = read_table(spark, data_dir, "model_weights")
    _, n_blocks = load_tensors(tensors_df, "photo_net", PHOTO_NET_SHAPES)["out_w"].shape

    def explode_tensor(name: str, index_col: str, value_col: str) -> DataFrame:
        tensor_df = tensors_df.filter(
            F.col("tensor") == f"photo_net.{name}"
        ).dropDuplicates(["tensor"])
        return tensor_df.select(F.posexplode("weights").alias(index_col, value_col))

    index_exprs = {
        "class_no": integer_divide(F.col("place"), n_blocks).cast("int"),
        "block": F.col("place") % n_blocks,
    }
    weights_df = F.broadcast(
        explode_tensor("out_w", "place", "weight").withColumns(index_exprs)
    )
    biases_df = F.broadcast(explode_tensor("out_b", "class_no", "bias"))

    photos_df = read_valid_images(
        spark, data_dir, "photo", workspace / "malformed", channels=3
    )
    means_df = images.score_photos(photos_df, _block_means).withColumnRenamed(
        "logits", "means"
    )
    # Add a surrogate key so that photos with the same image_id are not aggregated together.
    means_df = checkpoint_to_shared_folder(
        means_df.withColumn("photo", F.monotonically_increasing_id())
    )
    terms_df = means_df.select(
        "photo", "image_id", F.posexplode("means").alias("block", "mean")
    ).join(weights_df, "block")
    sums_df = terms_df.groupBy("photo", "image_id", "class_no").agg(
        F.sum(F.col("mean") * F.col("weight")).alias("total")
    )
    class_logit = F.struct("class_no", (F.col("total") + F.col("bias")).alias("logit"))
    ordered_logits = F.sort_array(F.collect_list(class_logit))["logit"].alias("logits")
    logits_df = (
        sums_df.join(biases_df, "class_no")
        .groupBy("photo", "image_id")
        .agg(ordered_logits)
    )
    return _top_five_class_names(
        logits_df, read_label_dictionary(spark, data_dir, "photo")
    )


def tag_photos_with_model_file(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    output: str | None = None,
    dictionary: DataFrame | None = None,
) -> DataFrame:
    """Predict each photo's top five classes with a pretrained ONNX model.

    The model takes normalized batches of shape (n, 3, 224, 224) and returns logits. Class names come from
    ``dictionary`` (see ``sources.labels``), which defaults to the 'photo' label dictionary. Writes ``malformed``.
    """
    workspace = open_workspace(spark, output, "photo_tagging")
    network = distribute_network(
        spark, model_path, (3, images.CROP_SIDE, images.CROP_SIDE)
    )
    photos_df = read_valid_images(
        spark, data_dir, "photo", workspace / "malformed", channels=3
    )
    labels_df = (
        read_label_dictionary(spark, data_dir, "photo")
        if dictionary is None
        else dictionary
    )
    return _top_five_class_names(images.score_photos(photos_df, network), labels_df)


def pretrained_network_tagging(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Predict each photo's top five classes with an ONNX model, if given, or by joining to the stored weights.

    Writes ``malformed``.
    """
    if model_path:
        return tag_photos_with_model_file(spark, data_dir, model_path, output)
    return _tag_photos_with_weights_table(spark, data_dir, output)
