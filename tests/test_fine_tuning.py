"""Tests that fine-tuning pairs each image's before and after predictions without a broadcast."""

from tests.support import append_input_file
from tests.test_merged_states import add_images
from tidecast.plans import image_models


def test_predictions_are_not_broadcast(spark, tmp_path, capsys):
    tensors = image_models.ImageClassifier.untrained(
        image_models.GARMENT_CLASSIFIER_SETTINGS
    ).tensors
    rows = [
        (f"garment_cnn.{name}", list(tensor.shape), tensor.ravel().tolist())
        for name, tensor in tensors.items()
    ]
    append_input_file(tmp_path, "model_weights", rows)
    data_dir = add_images(tmp_path, "garment")
    predictions_df = image_models.classifier_fine_tuning(
        spark, data_dir, hyperparameters={"epochs": "1"}
    )
    assert sorted(row.image_id for row in predictions_df.collect()) == list(
        range(0, 40, 4)
    )
    predictions_df.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Broadcast" not in plan
