"""Check the preprocessing jobs for bars, readings, series, matrices and images against hand-computed results."""

from datetime import datetime, timedelta

from tests.support import INF, NAN, append_input_file, assert_same_rows
from tidecast.plans import images, plants, series, trading
from tidecast.sources.tables import MEASURES

START = datetime(2021, 3, 5)


def minute(offset: float) -> datetime:
    return START + timedelta(minutes=offset)


def step(offset: int) -> datetime:
    return START + timedelta(hours=2 * offset)


def bars(data_dir, *rows) -> str:
    """Write (mnemonic, minute, price, volume) rows as bars with IDs from 0, plus one bar with an invalid time."""
    valid_bars = [
        (mnemonic, 1, f"{minute(offset):%F}", f"{minute(offset):%T}", price, volume)
        for mnemonic, offset, price, volume in rows
    ]
    invalid_bar = (rows[0][0], 1, "2021-03-05", "24:00", 1.0, 1)
    return append_input_file(
        data_dir,
        "trade_bars",
        [
            (bar_id, "file", *bar)
            for bar_id, bar in enumerate([*valid_bars, invalid_bar])
        ],
    )


def test_filters_each_file_to_date_of_first_bar_regardless_of_frequency(
    spark, tmp_path
):
    rows = [
        (2, "a", "2021-03-04", "00:00"),
        (1, "a", "2021-03-05", "00:01"),
        (3, "a", "2021-03-04", "00:00"),
    ]
    rows += [
        (4, "a", "2021-03-05", "0:01"),
        (5, "b", None, "00:00"),
        (6, "b", "2021-03-05", "00:00"),
    ]
    data_dir = append_input_file(
        tmp_path,
        "trade_bars",
        [(i, file, "A", 1, day, time, 1.0, 1) for i, file, day, time in rows],
    )
    expected = [
        (1, "a", "A", "2021-03-05", minute(1)),
        (4, "a", "A", "2021-03-05", None),
    ]
    assert_same_rows(trading.keep_first_date(spark, data_dir), expected)


def test_series_slice_bounds_are_inclusive(spark, tmp_path):
    excluded_rows = [
        ("QZX0", 779.5, 1.0, 1),
        ("QZX0", 900.5, 1.0, 1),
        ("qzx0", 800, 1.0, 1),
    ]
    data_dir = bars(
        tmp_path, ("QZX0", 780, NAN, 5), ("QZX0", 900, 2.0, None), *excluded_rows
    )
    assert_same_rows(
        trading.select_series_slice(spark, data_dir),
        [(0, minute(780), None, 5), (1, minute(900), 2, None)],
    )


def test_first_bars_are_ranked_by_time_then_id(spark, tmp_path):
    data_dir = bars(
        tmp_path,
        *(("A", offset, 1.0, 1) for offset in (9, 3, 3, 1, 7, 9)),
        (None, 0, 1.0, 1),
    )
    result_df = trading.first_bars_per_security(spark, data_dir).select(
        "rank", "bar_id"
    )
    assert_same_rows(result_df, list(enumerate([3, 1, 2, 4, 0], 1)))


def test_market_volume_fills_missing_minutes_and_sums_all_volume(spark, tmp_path):
    data_dir = bars(
        tmp_path, ("A", 0, 1.0, 2**32), (None, 0.5, 1.0, 1), ("B", 2, 1.0, None)
    )
    expected = [(minute(0), 2, 2**32 + 1), (minute(1), 0, 0), (minute(2), 1, 0)]
    assert_same_rows(trading.market_minute_volume(spark, data_dir), expected)


def test_prices_forward_fill_within_day_but_lags_span_days(spark, tmp_path):
    data_dir = bars(
        tmp_path,
        ("A", 0, 1.0, 4),
        ("A", 0.5, 3.0, None),
        ("A", 2, INF, 6),
        ("A", 1440, None, 8),
    )
    expected_grid = [
        (0, 2, 2, 4, 2, 4),
        (1, 0, None, None, 2, 0),
        (2, 1, None, 6, 2, 6),
        (1440, 1, None, 8, None, 8),
    ]
    assert_same_rows(
        trading.security_minute_grid(spark, data_dir),
        [("A", minute(offset), *values) for offset, *values in expected_grid],
    )
    expected_lags = [(0, 0, 0, 1, 4), (1, 1, 4, 3, 0), (2, 3, 0, 0, 6), (3, 0, 6, 0, 8)]
    assert_same_rows(
        trading.bar_lag_features(spark, data_dir).drop("mnemonic", "ts"), expected_lags
    )


def readings(data_dir, *rows) -> str:
    """Write (meter ID, minute, overrides) rows as meter readings. Measures without an override default to 1."""
    full_rows = [
        (
            meter_id,
            f"{minute(offset):%d/%m/%Y}",
            f"{minute(offset):%T}",
            *(overrides.get(name, 1.0) for name in MEASURES),
            START,
        )
        for meter_id, offset, overrides in rows
    ]
    return append_input_file(data_dir, "meter_readings", full_rows)


def records(data_dir, *targets) -> str:
    return append_input_file(
        data_dir,
        "series_records",
        [(i, START, target, None, None) for i, target in enumerate(targets)],
    )


def test_wide_format_sums_by_category_and_timestamp(spark, tmp_path):
    inputs = [
        (0, [1.0, 2.0], 0),
        (1, [10.0, NAN], 0),
        (1, [5.0], 4),
        (7, [1.0], 5),
        (8, [1.0], None),
    ]
    rows = [
        (i, step(offset), target, cat, None)
        for i, (offset, target, cat) in enumerate(inputs)
    ]
    expected = [
        (step(0), 1, *[None] * 4),
        (step(1), 12, None, None, None, 5),
        (step(2), *[None] * 5),
    ]
    assert_same_rows(
        series.category_wide_format(
            spark, append_input_file(tmp_path, "series_records", rows)
        ),
        expected,
    )


def test_training_statistics_exclude_holdout_data(spark, tmp_path):
    data_dir = records(tmp_path, [-4.0, 2.0, 0.5, *[NAN] * 502], [])
    train_stats = ("train", 1, 2, 2, -4, -1, 2, 3, True, False, False, False)
    test_stats = (
        "test",
        2,
        505,
        252.5,
        -4,
        -0.5,
        2,
        6.5 / 3,
        False,
        True,
        False,
        False,
    )
    assert_same_rows(
        series.dataset_statistics(spark, data_dir), [train_stats, test_stats]
    )


def test_difference_is_null_across_missing_values(spark, tmp_path):
    expected_values = [(3, None, 0), (1, -2, -2), (None, None, 0), (8, None, 0)]
    result_df = series.series_difference(
        spark, records(tmp_path, [3.0, 1.0, INF, 8.0], [])
    )
    assert_same_rows(
        result_df,
        [(0, step(offset), *values) for offset, values in enumerate(expected_values)],
    )


def test_sliding_examples_and_future_index_depend_on_series_length(spark, tmp_path):
    data_dir = records(tmp_path, [NAN, *map(float, range(1, 97))], [1.0] * 95, [])
    expected_examples = [
        (0, 0, [None, *range(1, 84)], 95, step(95)),
        (0, 1, [*range(1, 85)], 96, step(96)),
    ]
    assert_same_rows(series.sliding_examples(spark, data_dir), expected_examples)
    expected_index = [
        (i, horizon, step(origin), step(origin + horizon))
        for i, origin in enumerate([96, 94])
        for horizon in range(1, 85)
    ]
    assert_same_rows(series.future_index(spark, data_dir), expected_index)


def test_minmax_scaling_does_not_clip_test_values(spark, tmp_path):
    targets = [2.0, 6.0, 10.0], [5.0, 5.0, 6.0], [NAN, None, 1.0]
    scaled_and_restored = (
        [(-1, 2), (1, 6), (3, 10)],
        [(-1, 5), (-1, 5), (1, 6)],
        [(None, None)] * 3,
    )
    splits = ("train", "train", "test")
    expected = [
        (i, step(offset), splits[offset], *pair)
        for i, pairs in enumerate(scaled_and_restored)
        for offset, pair in enumerate(pairs)
    ]
    assert_same_rows(
        series.minmax_scale_and_restore(spark, records(tmp_path, *targets)), expected
    )


def test_image_validation_returns_first_matching_status(spark, tmp_path):
    cases = {
        "no_pixels": (None, None),
        "bad_shape": ([300], 0),
        "bad_pixel": ([0, 256], None),
        "unlabelled": ([0, 255], None),
        "bad_label": ([0, 255], 1),
        "ok": ([0, 255], 0),
    }
    append_input_file(
        tmp_path, "class_labels", [("digit", 0, "n0 zero"), ("photo", 1, "n1 other")]
    )
    rows = [
        (i, "digit", "test", 1, 2, 1, *case) for i, case in enumerate(cases.values())
    ]
    result_df = images.image_validation(
        spark, append_input_file(tmp_path, "images", rows)
    )
    assert_same_rows(
        result_df, [(i, "digit", "test", status) for i, status in enumerate(cases)]
    )


def test_converts_interleaved_channels_to_normalized_planes(spark, tmp_path):
    data_dir = append_input_file(
        tmp_path,
        "images",
        [(1, "photo", "test", 1, 2, 3, [0, 255, 0, 255, 0, 51], None)],
    )
    planes = (
        [-0.485 / 0.229, 0.515 / 0.229],
        [0.544 / 0.224, -0.456 / 0.224],
        [-0.406 / 0.225, -0.206 / 0.225],
    )
    assert_same_rows(
        images.normalize_images(spark, data_dir),
        [(1, i, 1, 2, plane) for i, plane in enumerate(planes)],
    )


def test_center_crop_trims_extra_column_from_right(spark, tmp_path):
    def make_pixels(columns):
        return [
            value
            for row in range(2)
            for column in columns
            for value in (row, column, 255)
        ]

    data_dir = append_input_file(
        tmp_path,
        "images",
        [(1, "photo", "test", 2, 227, 3, make_pixels(range(227)), None)],
    )
    assert_same_rows(
        images.center_crop_photos(spark, data_dir),
        [(1, 0, 1, 2, 224, make_pixels(range(1, 225)))],
    )


def test_block_sample_excludes_last_row(spark, tmp_path):
    data_dir = append_input_file(
        tmp_path,
        "feature_rows",
        [(3 * i, "a", float(i), NAN, None, 0.0) for i in range(93)],
    )
    expected = [(3 * i, i, "a", [i, None, None, 0]) for i in (*range(40, 50), 90, 91)]
    assert_same_rows(plants.block_sample(spark, data_dir), expected)
