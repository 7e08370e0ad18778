"""Small input tables covering edge cases. All data is synthetic, including the malformed records."""

import json
import math
import random
from itertools import accumulate, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gaugecast import metrics
from tests.support import at

NAN, INF = float("nan"), float("inf")
HOUR, DAY = 3600, 86400

APP_LABELS = {
    "namespace": "core",
    "pod": "net-access-0",
    "container": "net-access",
    "image": "app:1",
    "name": "abcdefgh",
}
LABEL_SETS = [
    APP_LABELS,
    APP_LABELS | {"pod": "net-access-é", "name": "abcdefg"},
    APP_LABELS | {"name": None},
    APP_LABELS | {"container": None, "image": "pause", "name": "😀" * 8},
    APP_LABELS | {"container": None, "image": None, "name": None},
    APP_LABELS | {"container": "", "image": ""},
    APP_LABELS | {"namespace": None},
    APP_LABELS | {"pod": "Net-access"},
    APP_LABELS | {"pod": ""},
    dict.fromkeys(APP_LABELS),
]
BLOCK_NAMES = [
    "B1",
    "B2",
    "007",
    "a/b",
    "a:b=c",
    "50% + *",
    "Übersicht",
    "..",
    "",
    "_hidden",
    ".hidden",
    "B1.bak",
]


def write_tables(
    tables: dict[str, list[dict]], output_dir: Path, schema_dir: str
) -> str:
    """Write each table as Parquet, using the schema of the matching file in `schema_dir`."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "block_entries": block_entries(),
        "decoder_lines": decoder_lines(rng),
        "series_chunks": series_chunks(rng),
        "metric_samples": metric_samples(rng),
        "run_requests": run_requests(rng),
        "arima_models": arima_models(),
        "additive_models": additive_models(),
        "lstm_models": lstm_models(rng),
        "saved_features": saved_features(rng),
    }


def make_forecastable_tables() -> dict[str, list[dict]]:
    """Build tables in which most series follow a forecastable pattern and the rest are edge cases."""
    rng = random.Random(7)
    return {
        "block_entries": block_entries(),
        "decoder_lines": make_counter_lines(rng),
        "metric_samples": make_seasonal_memory_series(rng),
        "arima_models": arima_models(),
    }


def to_epoch_millis(seconds: float) -> int:
    return int(at(seconds).timestamp() * 1000)


def block_entries() -> list[dict]:
    hour_ranges = [
        (0, 2),
        (26, 28),
        (26, 28),
        (27, 45),
        (45, 47),
        (50, 52),
        (52, 52),
        (60, 58),
        (70, 72),
        (72, 74),
    ]
    hour_ranges.append((640, 700))
    metas = [
        json.dumps(
            {
                "minTime": to_epoch_millis(start * HOUR),
                "maxTime": to_epoch_millis(end * HOUR),
            },
            indent=1,
        )
        for start, end in hour_ranges
    ]
    metas.append(
        json.dumps(
            {
                "parent": {"minTime": 1},
                "maxTime": to_epoch_millis(30 * HOUR),
                "minTime": to_epoch_millis(28 * HOUR) + 7,
            }
        )
    )
    valid_meta = '{"minTime": 1, "maxTime": 2}'
    malformed_metas = [
        None,
        "",
        '{"minTime": 1',
        '{"minTime": 1}',
        valid_meta.replace("1", '"1"'),
        valid_meta.replace("1", "1.5"),
    ]
    malformed_metas += [f"{valid_meta} x", f"[{valid_meta}]", f'{{"a": {valid_meta}}}']
    directories = [
        *zip(BLOCK_NAMES, metas, strict=True),
        *((f"broken{k}", text) for k, text in enumerate(malformed_metas)),
    ]
    directories.append((".ipynb_checkpoints", '{"minTime": 0, "maxTime": 5}'))
    rows = [
        {"entry_name": name, "is_dir": True, "meta_json": meta}
        for name, meta in directories
    ]
    return [*rows, {"entry_name": "lock", "is_dir": False, "meta_json": metas[0]}]


def decoder_lines(rng: random.Random) -> list[dict]:
    def make_record() -> str:
        labels = rng.choice([APP_LABELS, APP_LABELS, *LABEL_SETS]) | {
            "id": rng.choice(["/hot", "/hot", "/b", None])
        }
        labels |= {
            "__name__": rng.choice(
                [
                    metrics.MEMORY,
                    metrics.CPU_USAGE,
                    metrics.CPU_USAGE,
                    "",
                    None,
                    "a/b=c",
                ]
            )
        }
        labels |= rng.choice([{}, {"Pod": "upper"}, {"a.b `c`": " é\t"}, {"number": 5}])
        size = rng.choice([0, 1, 12, 30])
        values = [
            rng.choice(
                [k * 1.5, k, k, k, str(k), None, "NaN", "+Inf", "-Inf", "x", True]
            )
            for k in range(size)
        ]
        timestamps = [
            to_epoch_millis(DAY - 40) + rng.randrange(200) * 500 for _ in range(size)
        ]
        return json.dumps(
            {"metric": labels, "values": values, "timestamps": timestamps},
            ensure_ascii=rng.random() < 0.5,
        )

    malformed_lines = [
        "",
        " ",
        "level=warn",
        "null",
        "5",
        "{}",
        make_record()[:-9],
        make_record() + "x",
        make_record() * 2,
        f"[{make_record()}]",
    ]
    malformed_lines += [
        f" {make_record()}\t",
        '{"metric": null, "values": [], "timestamps": []}',
    ]
    malformed_lines.append('{"metric": {}, "values": [+Inf]}')
    for timestamps in ([], [None], ["1"], [1.5], [-1]):
        malformed_lines.append(
            json.dumps({"metric": {}, "values": [1], "timestamps": timestamps})
        )
    rows = []
    for output_id, block_id in enumerate([*BLOCK_NAMES[:-1], "B2", "B2", "unlisted"]):
        lines = [
            "opening",
            make_record(),
            "",
            *[make_record() for _ in range(12)] * 2,
            *malformed_lines,
        ]
        for line_no, text in enumerate(
            lines[:2] if block_id == "50% + *" else lines, 1
        ):
            rows.append(
                {
                    "output_id": output_id,
                    "block_id": block_id,
                    "line_no": line_no,
                    "line_text": text,
                }
            )
    samples = {
        "values": [k + k % 7 for k in range(110)],
        "timestamps": [to_epoch_millis(DAY + k) for k in range(110)],
    }
    long_series = json.dumps(
        {
            "metric": APP_LABELS | {"__name__": metrics.CPU_USAGE, "id": "/hot"},
            **samples,
        }
    )
    return [
        *rows,
        {"output_id": 1, "block_id": "B2", "line_no": 99, "line_text": long_series},
    ]


def series_chunks(rng: random.Random) -> list[dict]:
    file_names = [
        "20240304 000000-20240304 020000.json",
        "20240310 023000-20240310 043000.json",
        "copy.json",
        "",
    ]
    file_names += [
        "20240230 000000-20240301 000000.json",
        "20240101 000000-20240101 240000.json",
        file_names[0] + "\n",
    ]
    metric_names = [
        metrics.MEMORY,
        metrics.MEMORY,
        metrics.CPU_USAGE,
        metrics.FILE_SYSTEM_READS,
        metrics.THREADS,
        "",
    ]
    rows = []
    for _ in range(250):
        size, start = rng.choice([0, 1, 5, 20]), rng.choice(
            [to_epoch_millis(DAY - 5), to_epoch_millis(6 * DAY + 5.5 * HOUR), -3000]
        )
        timestamps = [
            rng.choice([None, *[start + rng.randrange(30) * 400] * 9])
            for _ in range(size)
        ]
        values = [
            rng.choice([None, NAN, INF, -INF, 0.0, 1.0, *[rng.uniform(-5, 50)] * 6])
            for _ in range(size)
        ]
        malformed_arrays = [
            (None, values),
            (timestamps, None),
            (None, None),
            (timestamps, [*values, 1.0]),
        ]
        timestamps, values = rng.choice(
            [*malformed_arrays, *[(timestamps, values)] * 9]
        )
        extra_labels = {
            label: rng.choice([None, None, "", "é", "é", "E"])
            for label in ("cgroup", "device", "note")
        }
        chunk = {
            "file_name": rng.choice(file_names),
            "metric": rng.choice(metric_names),
        }
        chunk |= {"timestamps": timestamps, "sample_values": values}
        rows += [
            chunk | extra_labels | rng.choice([APP_LABELS, *LABEL_SETS])
        ] * rng.choice([1, 1, 2])
    return [row | {"chunk_id": 100 - k} for k, row in enumerate(rows)]


def metric_samples(rng: random.Random) -> list[dict]:
    def make_series(
        series_id: int,
        metric: str,
        n: int,
        step: float,
        labels: dict,
        volatility: float = 1.0,
    ) -> list[dict]:
        rows, level = [], 50.0
        for k in range(n):
            level = abs(level + volatility * rng.gauss(0.2, 1)) * (
                rng.random() > 0.02 * volatility
            )
            value = level * 1048576 if metric == metrics.MEMORY else float(int(level))
            ts = at(5 * DAY + step * (k + 9 * (k > 20)))
            row = {"series_id": series_id, "metric": metric, "ts": ts, "value": value}
            invalid_value = {"value": rng.choice([None, NAN, INF, -INF])}
            duplicate_overrides = [
                {},
                {"value": value + volatility},
                invalid_value,
                rng.choice(LABEL_SETS),
            ]
            for override in [
                {},
                *rng.sample(duplicate_overrides, rng.choice([0, 0, 0, 0, 1, 2])),
            ]:
                rows.append(
                    labels
                    | row
                    | override
                    | {"loaded_at": at(rng.randrange(6, 10) * DAY)}
                )
        return rows

    rows = make_series(1, metrics.MEMORY, 700, 1800, APP_LABELS) + make_series(
        2, metrics.CPU_USAGE, 300, 15.5, APP_LABELS
    )
    rows += make_series(
        3, metrics.MEMORY, 105, 60, APP_LABELS, volatility=0
    ) + make_series(4, metrics.MEMORY, 40, 0, APP_LABELS)
    rows += (
        make_series(5, metrics.THREADS, 200, 60, APP_LABELS)
        + make_series(6, metrics.THREAD_LIMIT, 9, 600, APP_LABELS, volatility=20)[2:]
    )
    rows += [rows[0]] * 160
    rows += [
        rows[0] | {"series_id": 7, "value": None},
        rows[0] | {"series_id": -8, "ts": at(-60 * 365 * DAY)},
    ]
    metric_label_pairs = product(
        (metrics.MEMORY, metrics.CPU_USAGE, metrics.CPU_USER, metrics.CPU_SYSTEM),
        LABEL_SETS,
    )
    for series_id, (metric, labels) in enumerate(metric_label_pairs, 10):
        rows += make_series(
            series_id,
            metric,
            rng.choice([1, 2, 19, 45]),
            rng.choice([30, 2 * HOUR]),
            labels,
        )
    rng.shuffle(rows)
    return rows


def saved_features(rng: random.Random) -> list[dict]:
    """Build feature rows. Series 1 to 6 in path 'saved' are long, short, too short, single-timestamp, constant and all-invalid."""
    random_walk = list(accumulate(rng.gauss(0, 1) for _ in range(220)))
    series = [
        (random_walk, 60),
        (random_walk[:40], 60),
        (random_walk[:29], 60),
        (random_walk[:110], 0),
        ([5.0] * 120, 15),
    ]
    series.append(([None, NAN, INF], 60))
    tags = {
        "metric": metrics.CPU_USAGE,
        "container_level": "app",
        "feature_type": "cpu",
    }
    rows = [
        tags
        | {
            "data_path": "saved",
            "series_id": series_id,
            "ts": at(k * step),
            "value": value,
        }
        for series_id, (values, step) in enumerate(series, 1)
        for k, value in enumerate([*values, -INF])
    ]
    for path, n in (("Saved", 400), ("", 3), ("one row", 1)):
        for k in range(n):
            features = {
                name: rng.choice([None, NAN, INF, k, 1.5, 1.5])
                for name in ("value", "time_diff")
            }
            features |= {"usage_diff": NAN, "utilization": -INF}
            rows.append(
                tags
                | {"data_path": path, "series_id": k % 2, "ts": at(k // 9)}
                | features
            )
    rng.shuffle(rows)
    return rows


def make_counter_lines(rng: random.Random) -> list[dict]:
    lines = ["opening", "", "", '{"metric": {"cut']
    for cgroup, n in (("/a", 80), (None, 60), ("/shortest", 30), ("/too-short", 29)):
        values = [
            str(0.0),
            *accumulate(rng.uniform(2, 3) for _ in range(n - 1)),
            "NaN",
            None,
            "+Inf",
        ]
        timestamps = [to_epoch_millis(26 * HOUR + 30 * k) for k in range(len(values))]
        labels = APP_LABELS | {"__name__": metrics.CPU_USAGE, "id": cgroup}
        lines.append(
            json.dumps(
                {
                    "metric": labels,
                    "values": values[::-1],
                    "timestamps": timestamps[::-1],
                }
            )
        )
    return [
        {
            "output_id": output_id,
            "block_id": block_id,
            "line_no": line_no,
            "line_text": text,
        }
        for output_id, block_id in enumerate(["B1", "B2"])
        for line_no, text in enumerate(lines, 1)
    ]


def make_seasonal_memory_series(rng: random.Random) -> list[dict]:
    """Build series at the eligibility length thresholds, plus constant, single-timestamp and duplicated series."""

    def make_seasonal_points(n: int) -> list[tuple[float, float]]:
        return [
            (k * HOUR, 200 + k / 20 + 9 * math.sin(k * math.tau / 24) + rng.gauss(0, 1))
            for k in range(n)
        ]

    series = [
        make_seasonal_points(n) for n in (1, 500, 29, 30, 100, 101, 150, 180, 220, 260)
    ]
    series += [
        [(k * HOUR, 64.0) for k in range(110)],
        [(0, y) for _, y in make_seasonal_points(105)],
        make_seasonal_points(70) * 2,
    ]
    rows = [
        APP_LABELS
        | {
            "series_id": series_id,
            "metric": metrics.MEMORY,
            "ts": at(seconds),
            "value": value,
            "loaded_at": at(0),
        }
        for series_id, points in enumerate([*series, []])
        for seconds, value in [
            *((t, y * 1048576) for t, y in points),
            *((7, invalid) for invalid in (None, NAN, INF, -INF)),
        ]
    ]
    rng.shuffle(rows)
    return rows


def run_requests(rng: random.Random) -> list[dict]:
    invalid_times = [
        None,
        "",
        "2024-02-30 00:00:00",
        " 2024-03-05 00:00:00",
        "2024-03-05T00:00:00",
        "2024-3-5 0:00:00",
    ]
    choices = {
        "start_text": [
            *invalid_times,
            "1999-01-01 00:00:00",
            "2024-03-10 02:30:00",
            *["2024-03-05 02:00:00"] * 20,
        ],
        "end_text": [
            *invalid_times,
            "9999-12-31 23:59:59",
            *["2024-03-05 04:00:00", "2024-03-08 00:00:00"] * 10,
        ],
        "container_level": [
            None,
            "",
            "App",
            *["all", "app", "support", "upperlimit", "app+support"] * 4,
        ],
        "feature_type": [
            None,
            "disk",
            *["memory", "cpu", "utilization", "cpu_utilization"] * 4,
        ],
        "metric": [None, "", "other", *[metrics.MEMORY, metrics.CPU_USAGE] * 9],
        "pod_prefix": [None, None, "", "net-access-é", "net_", "%"],
        "model_kind": [None, "arima", "ARIMA", "ADDITIVE", "LSTM"],
        "data_path": [None, "", "saved"],
        **{
            f"do_{stage}": [False, True]
            for stage in ("download", "process", "generate", "train")
        },
    }
    rows = [
        {name: rng.choice(options) for name, options in choices.items()}
        for _ in range(80)
    ]
    full_run = {name: options[-1] for name, options in choices.items()} | {
        "pod_prefix": None
    }
    rows += [full_run | {"model_kind": kind} for kind in ("ARIMA", "ADDITIVE", "LSTM")]
    rows.append(full_run | {"end_text": "2024-03-06 04:00:00", "do_train": False})
    train_only = full_run | dict.fromkeys(
        ("do_download", "do_process", "do_generate"), False
    )
    rows += [
        train_only | {"model_kind": kind}
        for kind in ("ARIMA", "ADDITIVE", "LSTM", "LSTM")
    ]
    rows.append(train_only | {"data_path": "nowhere"})
    return [row | {"request_id": k} for k, row in enumerate(rows)]


def make_model_variants(base: dict, overrides: list[dict]) -> list[dict]:
    """Build variants of a base model for a long, a short and an unknown series, with ties on `saved_at`."""
    rows = []
    for k, (series_id, override) in enumerate(product((1, 3, 999), overrides)):
        timestamps = {"saved_at": at(k % 3), "trained_until": at(5 * DAY + k % 4 * 900)}
        rows.append(
            base | {"model_id": k, "series_id": series_id} | timestamps | override
        )
    return rows


def arima_models() -> list[dict]:
    base = {"d": 1, "center": 50.0, "ar": [0.5, -0.2], "ma": [0.3]}
    base |= {"recent_values": [52.0, 51, 49], "recent_errors": [1.0]}
    valid = [
        {},
        {"d": 0},
        {"ar": [], "ma": []},
        {"d": 0, "ar": [], "recent_values": []},
        {"d": 0, "ar": [], "ma": []},
    ]
    valid.append(
        {
            "d": 0,
            "ar": [0.5, 0.2, 0.1],
            "ma": [0.1] * 3,
            "recent_errors": [1.0, 2, 3, 4],
        }
    )
    valid.append({"trained_until": at(15 * DAY)})
    invalid = [
        {"d": 2},
        {"d": None},
        {"center": NAN},
        {"ar": None},
        {"ma": [None]},
        {"ar": [INF]},
    ]
    invalid.append({"recent_values": [1.0]})
    return make_model_variants(
        base, [*valid, *invalid, {"trained_until": at(99 * DAY)}]
    )


def additive_models() -> list[dict]:
    fourier_term = {"period_days": 0.5, "a": 1.0, "b": -2.0}
    base = {"origin": at(5 * DAY), "intercept": 50.0, "slope": 1.0, "sigma": 2.0}
    base |= {"changepoints": [{"at_day": 0.01, "delta": -0.5}], "waves": [fourier_term]}
    valid = [
        {},
        {},
        {"changepoints": [], "waves": []},
        {"sigma": 0.0},
        *({"slope": k / 10} for k in range(70)),
    ]
    invalid = [
        {"slope": NAN},
        {"sigma": None},
        {"waves": None},
        {"changepoints": [None]},
    ]
    invalid.append({"waves": [fourier_term | {"period_days": 0.0}]})
    return make_model_variants(base, [*valid, *invalid])


def lstm_models(rng: random.Random) -> list[dict]:
    gates = ("input_gate", "cell_gate", "output_gate")
    base = {
        gate: [[rng.gauss(0, 0.3) for _ in range(11)] for _ in range(2)]
        for gate in gates
    }
    base |= {
        "optimizer": "Adam",
        "lo": 40.0,
        "hi": 90.0,
        "dense": [0.7, -0.4],
        "bias": 0.1,
    }
    valid = [{}, {"hi": 40.0}, {"optimizer": None}, {"trained_until": at(15 * DAY)}]
    invalid = [
        {"bias": NAN},
        {"lo": None},
        {"dense": [1.0]},
        {"dense": None},
        {"cell_gate": [[0.0] * 10] * 2},
    ]
    return make_model_variants(
        base,
        [
            *valid,
            *invalid,
            {"cell_gate": [None, None]},
            dict.fromkeys((*gates, "dense"), []),
        ],
    )
