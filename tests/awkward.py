"""Small input tables of edge cases. All rows, including the deliberately corrupted text, are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np

from tests.support import INF, NAN, append_input_file, copy_tables

# 01:30 on the night of the Central European DST transition, when clocks jump from 02:00 to 03:00.
DST_TRANSITION_TS = datetime(2021, 3, 28, 1, 30)
START = datetime(2021, 2, 1)
STEP = timedelta(hours=2)


def _trade_bar_rows() -> list[tuple]:
    day = "2021-03-05"
    previous_day = "2021-03-04"
    invalid_times = (
        "24:00",
        "13:60",
        "9:00",
        "13:00 ",
        "13:00:60",
        "13:00\n",
        "",
        None,
    )
    bars = [
        ("a", "QZX0", day, "13:00", 10.0, 100),
        ("a", "QZX0", day, "13:00", 10.0, 100),
        ("a", "QZX0", day, "12:59:59", NAN, 1 << 40),
        ("a", "QZX0", day, "13:04:30", INF, None),
        ("a", "QZX0", day, "15:00:00", None, 0),
        ("a", "QZX0", day, "15:00:01", 12.0, 7),
        ("a", "QZX0", previous_day, "23:59", 9.0, 5),
        ("a", "qzx0", day, "13:01", 1.0, 1),
        ("a", " QZX0", day, "13:02", 1.0, 1),
        ("a", None, day, "14:45", 1.0, 30),
        ("b", "TWO", None, "13:00", 1.0, 1),
        ("b", "TWO", day, "13:00", None, None),
        ("b", "TWO", day, "13:01", 2.0, 3),
        ("c", "FLAT", "2021-02-30", "13:00", 1.0, 1),
        ("c", "FLAT", "2021-02-30", "13:01", 1.0, 1),
        *(
            ("c", "FLAT", day, f"14:{minute:02d}", None if minute < 10 else 3.0, 4)
            for minute in range(12)
        ),
        *(("d", "", day, time, 1.0, 1) for time in invalid_times),
        *(
            ("d", "", date, "13:00", 1.0, 1)
            for date in ("2021-3-5", " 2021-03-05", "0000-01-01", "n/a", day)
        ),
    ]
    return [
        (10 * i - 50, file, symbol, 1, *rest)
        for i, (file, symbol, *rest) in enumerate(bars)
    ]


def _meter_reading_rows() -> list[tuple]:
    def make_reading(
        meter: int,
        date: str | None,
        time: str | None,
        power: float | None,
        delay: float = 0,
    ) -> tuple:
        voltage = None if power is None else 230 + power
        return (
            meter,
            date,
            time,
            power,
            0.1,
            voltage,
            5.0,
            1.0,
            2.0,
            3.0,
            DST_TRANSITION_TS + timedelta(hours=delay),
        )

    long_history = [START + step * STEP for step in range(505) if step % 50 != 7]
    return [
        make_reading(1, "27/3/2021", "23:59:00", None),
        make_reading(1, "28/3/2021", "01:30:00", 1.0),
        make_reading(1, "28/03/2021", "01:30:00", 2.0),
        make_reading(1, "28/3/2021", "01:30:00", NAN),
        make_reading(1, "28/3/2021", "01:31:00", 5.0, delay=2.5),
        make_reading(1, "28/3/2021", "01:31:00", 4.0, delay=2.6),
        make_reading(1, "28/3/2021", "02:30:00", INF, delay=1),
        make_reading(1, "28/3/2021", "02:30:00", INF, delay=1),
        make_reading(1, "28/3/2021", "09:00:00", -0.5, delay=8),
        make_reading(2, "28/3/2021", "01:00:00", None),
        *(
            make_reading(3, date, "01:00:00", 1.0)
            for date in ("31/2/2021", "0/0/0", "1/1/21", "001/1/2021", "", None)
        ),
        *(
            make_reading(3, "1/1/2021", time, 1.0)
            for time in ("01:00", "1:00:00", "24:00:00", "?", None)
        ),
        *(
            (4, f"{ts:%d/%m/%Y}", f"{ts:%H:%M:%S}", *[float(ts.hour)] * 7, ts)
            for ts in long_history
        ),
    ]


def _load_matrix_rows(rng: np.random.Generator) -> list[tuple]:
    matrix = (
        20
        + 10 * np.sin(np.arange(1000)[:, None] * np.pi / 12 + np.arange(6))
        + rng.normal(size=(1000, 6))
    )
    matrix[:, 4], matrix[:, 5] = 0, -matrix[:, 5]
    loads_by_step = dict(enumerate(matrix.tolist())) | {
        3: None,
        4: [],
        5: [NAN, None],
        990: [INF, 99.0],
    }
    return [
        *((1, 3 * step + 7, loads) for step, loads in loads_by_step.items()),
        *((2, line_no, [2.0, 2.0]) for line_no in range(1, 261)),
        (3, 1, [4.0]),
        *((4, line_no, loads) for line_no, loads in enumerate([None, [], None], 1)),
        *((5, line_no, [float(line_no)] * line_no) for line_no in range(1, 6)),
    ]


def _series_record_rows(rng: np.random.Generator) -> list[tuple]:
    def make_seasonal_series(length: int) -> list[float]:
        return (
            10 + 5 * np.sin(np.arange(length) * np.pi / 6) + rng.normal(size=length)
        ).tolist()

    series_with_gaps = make_seasonal_series(700)
    series_with_gaps[0] = NAN
    series_with_gaps[30] = None
    series_with_gaps[190:200] = [INF] * 10
    series_with_gaps[-1] = NAN
    return [
        (1, START, series_with_gaps, 0, [make_seasonal_series(784), [0.0] * 784]),
        (2, START, [], None, None),
        (3, DST_TRANSITION_TS + timedelta(hours=1, microseconds=500), [1.5], 1, []),
        (4, START, [7.0] * 90, 3, [None, [1.0, NAN], []]),
        (5, START, [NAN, None, -INF] * 200, 7, None),
        (6, START, [0.0, 1.0, 0.5, 1.5, 0.25, 0.75], 4, None),
        (7, START, [3.0, 0.0, 2.5, -1.0, 40.0, 1.0], 3, None),
        (8, datetime(1969, 12, 25, 1), make_seasonal_series(504), 2, None),
        (9, START, make_seasonal_series(588), 2, None),
    ]


def _forecast_path_rows(rng: np.random.Generator) -> list[tuple]:
    def make_forecast(series_id: int, origin: datetime, paths: list) -> list[tuple]:
        return [(series_id, origin, 300 * i, draws) for i, draws in enumerate(paths)]

    def sample_paths(n_paths: int, n_steps: int) -> list[list[float]]:
        return rng.normal(10, 3, (n_paths, n_steps)).round(1).tolist()

    ragged_paths = [
        *sample_paths(4, 30),
        *sample_paths(1, 13),
        None,
        [],
        [NAN, None, INF, 1.0],
    ]
    return [
        *make_forecast(1, START + 180 * STEP, ragged_paths) * 2,
        *make_forecast(1, START + 185 * STEP, sample_paths(3, 24)),
        *make_forecast(1, START + 690 * STEP, sample_paths(5, 12)),
        *make_forecast(1, START + 100.5 * STEP, sample_paths(2, 3)),
        *make_forecast(1, START - 2 * STEP, sample_paths(1, 5)),
        *make_forecast(2, START, [None]),
        *make_forecast(
            3,
            DST_TRANSITION_TS - timedelta(hours=1, microseconds=-500),
            [[1.0], [2.0], [4.0], [8.0]],
        ),
        *make_forecast(3, DST_TRANSITION_TS + timedelta(hours=1), [[1.0]]),
        *make_forecast(4, START, [[7.0, 6.0], [7.0, 9.0]]),
        *make_forecast(6, START - STEP, (rng.random((3, 6)) * 0.9).tolist()),
        *make_forecast(
            7, START - STEP, [[0.0, 0.0, 1.0, 1.0, 2.0, 5.0], [9.0, 0.0, 3.0, 2.0, 2.0]]
        ),
        *make_forecast(8, datetime(1969, 12, 31, 21), sample_paths(2, 4)),
        *make_forecast(99, START, sample_paths(2, 2)),
    ]


def _image_rows(rng: np.random.Generator) -> list[tuple]:
    def make_image(
        dataset: str,
        split: str,
        height: int,
        width: int,
        channels: int,
        label: int | None,
    ) -> list:
        pixels = rng.integers(0, 256, height * width * channels).tolist()
        return [dataset, split, height, width, channels, pixels, label]

    valid = [
        make_image(name, split, 28, 28, 1, 3)
        for name in ("garment", "digit")
        for split in ("train", "test") * 2
    ]
    photos = [
        make_image("photo", "test", *shape, 3, None)
        for shape in ((1, 1), (5, 9), (229, 226), (300, 224))
    ]
    images = [
        *valid,
        valid[1],
        *photos,
        *(make_image("garment", "test", 28, 28, 1, label) for label in (None, -1, 10)),
        make_image("garment", "train", 14, 56, 1, 0),
        make_image("photo", "other", 2, 2, 1, 0),
        make_image("unknown", "train", 2, 2, 2, 0),
        *(
            ["photo", "test", 1, 1, 3, pixels, None]
            for pixels in (None, [], [1, None, 3], [1, 256, 3], [-1, 0, 0])
        ),
        ["photo", "test", 0, 5, 3, [], None],
        ["photo", "test", -1, -1, 3, [1, 2, 3], None],
        ["photo", "test", 2**31 - 1, 2**31 - 1, 2**31 - 1, [1], None],
    ]
    return [(7 * i, *image) for i, image in enumerate(images)]


def _feature_rows(rng: np.random.Generator) -> list[tuple]:
    rows = [
        [rng.choice(["a", "b", "é"]), *(rng.random(4) * 9).round(2).tolist()]
        for _ in range(145)
    ]
    rows[40][1] = None
    rows[41][2] = NAN
    rows[42][3] = INF
    rows[43][0] = None
    rows[44][1:] = 8.4, 4.1, 3.75, 1.85
    return [(i**3 - 1000, *row) for i, row in enumerate(rows)]


def _class_score_rows() -> list[tuple]:
    scores = [
        ("m", "garment", 4, [0.0, 1.0, 2.0, 3.0, 4.0, 3.0, 2.0]),
        ("m", "garment", 1, [5.0, 5.0, 1.0]),
        ("m", "garment", 1, [-0.0, 0.0]),
        ("m", "digit", 4, [1e300, 1e300, -1e300, 0.0, 1e300]),
        ("m", "digit", 12, [1.0, 2.0]),
        ("m", "digit", -1, [1.0]),
        ("m", "other", 0, [1000.0, 999.0]),
        ("m", "digit", None, [1.0, 2.0]),
        *(
            ("M", "digit", 0, logits)
            for logits in (None, [], [1.0, None], [1.0, NAN], [INF, 1.0])
        ),
    ]
    rows = [(i, *score, DST_TRANSITION_TS) for i, score in enumerate(scores)]
    return rows + rows[::2]


def _training_history_rows() -> list[tuple]:
    def make_batch(
        run: int,
        epoch: int,
        loss: float | None,
        examples: int = 8,
        batch_no: int = 0,
        delay: int = 0,
    ) -> tuple:
        return (
            run,
            epoch,
            "train",
            batch_no,
            examples,
            loss,
            None,
            2.0,
            DST_TRANSITION_TS + timedelta(seconds=delay),
        )

    losses = [3.0, 2.0, 2.0, NAN, 2.0 - 1e-12, *[2.5] * 7, 0.1, 0.2]
    return [
        *(make_batch(1, 2 * epoch, loss) for epoch, loss in enumerate(losses)),
        *(make_batch(2, epoch, None) for epoch in range(12)),
        *[
            make_batch(3, 0, 9.0),
            make_batch(3, 0, 1.0, delay=5),
            make_batch(3, 0, 4.0, examples=2, batch_no=1),
        ]
        * 2,
        make_batch(3, 1, 0.5),
        make_batch(3, 1, 0.5, examples=0, delay=1),
        (3, 0, "validation", 0, 2**31 - 1, 1.0, 0.5, 0.0, DST_TRANSITION_TS),
        (3, 0, "validation", 1, 2**31 - 1, INF, NAN, None, DST_TRANSITION_TS),
        make_batch(4, 0, 1.0),
        make_batch(4, 0, 1.0, examples=-1, delay=1),
        (5, 0, "Train", 0, 4, 1.0, 1.0, 1.0, DST_TRANSITION_TS),
    ]


def _record_file_contents() -> list[str]:
    start = "2021-03-28 02:00:00"
    records = [
        {
            "target": [1, 2.5e3, None, "NaN"],
            "cat": 0,
            "dynamic_feat": [[1, 2], []],
            "note": "ignored",
        },
        {"target": [1], "cat": None, "dynamic_feat": None},
        {"target": [1], "dynamic_feat": []},
        {"target": []},
        {},
        *(
            {"target": target}
            for target in (None, 1, "NaN", ["1"], [True], [[1]], ["nan"], {"a": 1})
        ),
        *(
            {"target": [1], "cat": cat}
            for cat in (1.5, "1", True, 2**31, [1], -(2**31))
        ),
        *(
            {"target": [1], "dynamic_feat": feat}
            for feat in (1, [1], [None], [[None]], [["NaN"]], [["1"]], "x")
        ),
        *(
            {"target": [1], "start": text}
            for text in ("2021-02-30 00:00:00", "2021-03-28", "2021-03-28T02:00:00", 5)
        ),
    ]
    lines = [json.dumps({"start": start} | record) for record in records]
    malformed = [
        "[1]",
        "null",
        " ",
        lines[1][:-1],
        lines[1] + " x",
        lines[1] * 2,
        lines[1].replace('"', "'"),
    ]
    return ["\r\n".join(lines), "\n".join(["", *malformed, lines[0], lines[0], ""])]


def _exchange_file_contents() -> list[str]:
    valid = {"start": "2021-03-27 22:00:00", "target": [1, "NaN", None, 4.5]}
    instances = [
        valid,
        {"start": "soon", "target": [1]},
        {"start": valid["start"]},
        valid | {"target": []},
        5,
        valid,
        valid,
    ]
    quantiles = {"0.09999999999999998": [1, "2", None, True], "mean": [2.5], "0.5": []}
    predictions = [{"quantiles": quantiles, "samples": [[1.0], [], [2.0, 3.0]]}] * 5 + [
        {"samples": [[7]]}
    ]
    config = {
        "num_samples": 3,
        "output_types": ["samples"],
        "quantiles": ["0.9", "0.50", "0.5", "0.9", "2", "x"],
    }
    exchanges = [
        {
            "request": {"instances": instances, "configuration": config},
            "response": {"predictions": predictions},
        },
        {"request": {"instances": [valid]}, "response": {"predictions": predictions}},
        {
            "request": {"instances": [valid], "configuration": {"quantiles": []}},
            "response": {"error": "not ready"},
        },
        {"request": {"instances": []}},
        {"response": {"predictions": predictions}},
        [],
    ]
    return [*map(json.dumps, exchanges), json.dumps(exchanges[1])[:-5]]


def _landed_file_rows() -> list[tuple]:
    numbers = [
        "1.5",
        "-2.0e+03",
        "+7",
        " 1",
        "1.",
        ".5",
        "NaN",
        "1e999",
        "0x10",
        "1d",
        "",
        "9223372036854775808",
    ]
    feeds = {
        "bars": [
            "Mnemonic,Date,Time,StartPrice,TradedVolume\r\n\r\n A ,2021-03-28,02:30,1,2,\r\nB\r\n,,,,\r\n"
            + "".join(
                f" Ä ,2021-03-28,02:30:15,{number},{number}\n" for number in numbers
            ),
            'TradedVolume,x,TradedVolume,mnemonic,Date\n1,"2",3,4,2021-03-03\n1,2,3,4,5,6\n-4',
            "\nMnemonic,Date\nA",
            "Mnemonic",
        ],
        "meter": [
            "1/1/2021;00:00:00\n28/3/2021;02:30:00;?;;NaN;1;2;3;4\n\n1/01/2021;00:00:00\n31/2/2021;00:00:00;1\n"
            "1/1/2021;00:00:00;1;2;3;4;5;6;7;\n1/1/2021;00:00;1\ngarbled\r\n1/1/2021;00:00:00;1,5;2e0",
        ],
        "matrix": [
            "\r\n1,2,3\n\n4\n4\n5,NaN,6,7\n,,\n \n" + ",".join(numbers) + "\n",
            "1\n2",
        ],
        "labeled": [
            "b,1,2,3,4\né,1,2\n\n,1,x,3,4\na,1,2,3,4,\r\na,5,6,7,8\n" * 3,
            "z,0,0,0,0",
        ],
        "payload": [
            "8.4,4.1,3.75,1.85\r\n\r\n9,4,7,3\n9,4,7,3",
            "1,2,3",
            "1,2,3,4,",
            "1,2,3,4\n1,2,3,NaN",
            "\n\n",
        ],
        "records": _record_file_contents(),
        "exchange": _exchange_file_contents(),
    }
    files = [
        (feed, "text/csv", content)
        for feed, contents in feeds.items()
        for content in [*contents, "", None]
    ]
    files += [
        ("payload", content_type, "1,2,3,4")
        for content_type in (None, "TEXT/CSV", "text/csv; charset=utf-8")
    ]
    return [
        (
            number - 3,
            feed,
            f"{feed}/{'éz'[number % 2]} {99 - number}",
            content_type,
            DST_TRANSITION_TS,
            content,
        )
        for number, (feed, content_type, content) in enumerate(files)
    ]


def _event_rows(rng: np.random.Generator) -> list[tuple]:
    busy_hours = rng.integers(0, 40, 60).tolist()
    hours_by_type = {
        "busy": busy_hours,
        "sparse": [0, 9],
        "short": [0, 1],
        "three": [0, 1, 2],
        None: [0, 5],
    }
    events = [
        (DST_TRANSITION_TS + timedelta(hours=hour), event_type, rng.random())
        for event_type, hours in hours_by_type.items()
        for hour in hours
    ]
    events += [
        (None, "busy", 1.0),
        *((DST_TRANSITION_TS, "busy", value) for value in (None, NAN, INF)),
    ]
    return [(i // 2, *event) for i, event in enumerate(events)]


def _embedding_rows() -> list[tuple]:
    vectors = [
        [1, 2, 3, 4, 5, 6],
        [0.1, 1000, -3, 4, 5, 6, 7],
        [1] * 5,
        [],
        None,
        [1] * 6 + [None],
        [NAN] + [1] * 6,
    ]
    return [(i, vector, 0) for i, vector in enumerate(vectors)]


def _order_line_rows() -> list[tuple]:
    first_ts = datetime(2021, 3, 1, 23, 59)
    last_ts = datetime(2021, 3, 29)
    base_rows = [
        (1, 1, 2.0, first_ts),
        (1, 1, 2.0, first_ts),
        (2, 1, NAN, last_ts),
        (2, 1, 5.0, None),
        (77, 1, 1.5, last_ts),
    ]
    return [
        *base_rows,
        (3, 2, None, first_ts),
        (2, 3, 4.0, last_ts),
        (1, None, 8.0, first_ts),
        (1, 4, 3.0, None),
    ]


def write_edge_case_tables(folder: Path) -> str:
    """Write each input table as two files with rows in random order, and return the folder path."""
    rng = np.random.default_rng(0)
    tables = {
        "trade_bars": _trade_bar_rows(),
        "meter_readings": _meter_reading_rows(),
        "load_matrix": _load_matrix_rows(rng),
        "series_records": _series_record_rows(rng),
        "forecast_paths": _forecast_path_rows(rng),
        "images": _image_rows(rng),
        "feature_rows": _feature_rows(rng),
        "class_scores": _class_score_rows(),
        "training_history": _training_history_rows(),
        "landed_files": _landed_file_rows(),
        "lineitem": _order_line_rows(),
        "orders": [
            (1, datetime(2021, 2, 26, 9)),
            (2, datetime(2021, 3, 3)),
            (3, None),
            (4, datetime(2021, 3, 3, 23)),
        ],
        "supplier": [(1, 0), (2, None), (9, 4)],
        "events": _event_rows(rng),
        "embeddings": _embedding_rows(),
    }
    for name, rows in tables.items():
        for indices in np.array_split(rng.permutation(len(rows)), 2):
            append_input_file(folder, name, [rows[i] for i in indices])
    return copy_tables(folder, "class_labels", "model_weights")
