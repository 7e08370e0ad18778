import json

import pandas as pd
import pytest

from gaugecast import cli
from gaugecast.plans.catalog import all_jobs
from gaugecast.sources.tables import Table
from tests.support import to_dicts, tuples


@pytest.fixture(autouse=True)
def own_session(spark, monkeypatch):
    """Run each command in an isolated Spark session, because commands modify the session config."""
    monkeypatch.setattr(cli, "build_session", lambda cores: spark.newSession())


def test_run_trains_on_dumps_from_custom_application(tmp_path, capsys):
    labels = {
        "__name__": "load",
        "namespace": "shop",
        "pod": "web-1",
        "container": "web",
    }
    samples = {
        "values": [k % 7 for k in range(30)],
        "timestamps": list(range(0, 30_000, 1000)),
    }
    dump = tmp_path / "dump.json"
    dump.write_text(
        "\n".join(
            json.dumps({"metric": labels | {"id": name}, **samples}) for name in "ab"
        )
    )
    options = "--metric load --level app --feature-type cpu --model-kind ADDITIVE --pooled --application shop,web,web"
    cli.main(
        [
            "run",
            "generate",
            "train",
            "--out",
            f"{tmp_path}/out",
            "--dump-path",
            str(dump),
            *options.split(),
        ]
    )
    assert "|all|60|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    "option, gains", [([], [0, 0, 2, 10]), (["--pooled"], [-7, 0, 9, 17])]
)
def test_features_are_derived_from_saved_extract(spark, tmp_path, option, gains):
    times = pd.date_range("2024-03-04", periods=4, freq="10s", unit="us")
    extract = pd.DataFrame(
        {"date_col": times, "values": [1, 10, 3, 20], "container": list("abab")}
    )
    extract.to_parquet(tmp_path / "extract.parquet")
    path_args = ["--data-path", f"{tmp_path}/extract.parquet", "--out", str(tmp_path)]
    cli.main(["features", *path_args, "--feature-type", "utilization", *option])
    assert (
        sorted(
            row["usage_diff"]
            for row in to_dicts(Table(spark, tmp_path / "features").read())
        )
        == gains
    )


def test_job_accepts_options_and_saves_result(spark, tiny, tmp_path):
    cli.main(
        [
            "job",
            "top_memory_pods",
            "--tables",
            tiny,
            "--out",
            str(tmp_path),
            "--set",
            "count=1",
        ]
    )
    assert tuples(
        Table(spark, tmp_path / "result").read().select("place").distinct()
    ) == [(1,)]


@pytest.mark.parametrize(
    "words, message",
    [
        ("job nothing --out {}", "unknown job"),
        ("job cpu_rate --set count=1 --out {}", "no option 'count'"),
        ("run process --out {}", "needs a start and an end"),
        (
            "run generate --metric up --level app --feature-type cpu --out {}",
            "nothing has been saved",
        ),
        ("import --tables {}", "name a block store"),
        ("import --tables {0} --block-store {0}/missing", "there is no block store"),
    ],
)
def test_invalid_usage_exits_with_error_message(tmp_path, capsys, words, message):
    with pytest.raises(SystemExit, match="2"):
        cli.main(words.format(tmp_path).split())
    assert message in capsys.readouterr().err


def test_lists_all_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(all_jobs())
    assert all(line.endswith(".") for line in lines[1::2])
