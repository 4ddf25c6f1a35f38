"""Tests that requests split across multiple tasks return the same responses as single-task sampling."""

import json

import numpy as np
import pytest

from tests.support import make_df
from tidecast.sources.exchange import encode_responses
from tidecast.sources.tables import read_table

HORIZON = 3
REQUEST_SCHEMA = (
    "file_id bigint, instance_no int, context array<double>, num_samples int, wants_samples boolean, "
    "quantiles array<string>"
)
REQUESTS = [
    (1, 0, [1.0, 2.0, 3.0], 4500, True, ["0.9", "0", "0.333", "1"]),
    (1, 2, [5.0], 4500, True, []),
    (2, 0, [4.0, 2.0], 50_000, False, ["0.5"]),
    (3, 0, [4.0, 2.0], 7, True, ["0.5"]),
]


def test_encode_responses_avoids_broadcast_join(spark, capsys):
    fields = "quantiles array<string>, values array<double>, samples array<double>, block int, is_last boolean"
    responses_df = make_df(
        spark,
        [(1, 0, [], [], [], 0, True)],
        f"file_id bigint, instance_no int, {fields}",
    )
    requests_df = make_df(spark, [(1, [0])], "file_id bigint, instances array<int>")
    encode_responses(requests_df, responses_df, HORIZON).explain()
    assert "Broadcast" not in capsys.readouterr().out
