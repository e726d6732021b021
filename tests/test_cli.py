"""Tests for the dataflow CLI, the jobs CLI and the example specs."""

import json
from pathlib import Path

import pytest

from feedsieve import cli, load_spec, validations_for
from feedsieve.plans import compose
from feedsieve.policies import cli as jobs_cli
from feedsieve.policies.catalogue import discover_jobs, get_job_summary
from feedsieve.policies.standard import STANDARD_VALIDATIONS
from tests.support import policy, read_json_folder, write_lines

EXAMPLE_SPEC_PATH = Path(__file__).parents[1] / "examples" / "policies.json"


def run_example(root, *arguments):
    return cli.main(
        ["--config", str(EXAMPLE_SPEC_PATH), "--root", str(root), *arguments]
    )


def test_example_spec_uses_standard_validations():
    (daily_dataflow,) = load_spec(EXAMPLE_SPEC_PATH, "daily")
    assert daily_dataflow.steps[0].validations == STANDARD_VALIDATIONS


@pytest.mark.usefixtures("spark")
def test_example_routes_records_and_logs_counts(tmp_path, caplog):
    # The last line is deliberately truncated to produce a corrupt record.
    input_rows = [
        policy(broker="north"),
        policy(driver_age=None),
        '{"policy_number": "70',
    ]
    write_lines(tmp_path / "landing" / "monday.jsonl", input_rows)
    assert run_example(tmp_path, "--dataflow", "daily", "--time-zone", "UTC") == 0

    (accepted,) = read_json_folder(tmp_path / "accepted")
    assert accepted.pop("ingestion_dt") and accepted == input_rows[0]
    rejected = read_json_folder(tmp_path / "discards")
    error_counts = {
        row.get("_corrupt_record"): len(row["validation_errors"]) for row in rejected
    }
    assert error_counts == {None: 4, input_rows[2]: 25}
    assert "accepted 1 and rejected 2" in caplog.text


@pytest.mark.usefixtures("spark")
def test_example_ingests_new_files_incrementally(tmp_path):
    arguments = (
        "--dataflow",
        "referrals",
        "--new-files-only",
        str(tmp_path / "progress"),
    )
    for day, price in (("monday", 25_000.0), ("tuesday", 30_000.0)):
        write_lines(
            tmp_path / "landing" / f"{day}.jsonl", [policy(), policy(price=price)]
        )
        assert run_example(tmp_path, *arguments) == 0
    prices = [row["price"] for row in read_json_folder(tmp_path / "referrals")]
    assert sorted(prices) == [25_000.0, 30_000.0]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["--dataflow", "Daily"], "No dataflow named 'Daily'"),
        (["--config", "no-such-spec.json"], "no-such-spec.json"),
        (["--retries", "1", "--retry-delay", "0"], "Attempt 1 failed"),
        (["--new-files-only", "progress"], "needs the saveMode APPEND"),
    ],
)
def test_failure_logs_error_and_exits_with_code_one(
    tmp_path, caplog, arguments, message
):
    assert run_example(tmp_path, *arguments) == 1
    assert message in caplog.text
    assert not list(tmp_path.iterdir())


@pytest.mark.usefixtures("spark")
def test_retry_skips_completed_dataflows(tmp_path, monkeypatch):
    def write_input(name):
        write_lines(tmp_path / name / "file.json", [{"id": name}])

    def make_append_dataflow(name):
        sink = compose.sink("feed", "out", "JSON", saveMode="append")
        return compose.dataflow(
            name, [compose.source("feed", name, "JSON")], sinks=[sink]
        )

    write_input("early")
    monkeypatch.setattr(
        "feedsieve.plans.retry.sleep", lambda _seconds: write_input("late")
    )
    spec_path = tmp_path / "spec.json"
    spec_path.write_text(
        json.dumps(
            compose.spec(make_append_dataflow("early"), make_append_dataflow("late"))
        )
    )
    assert (
        cli.main(
            ["--config", str(spec_path), "--root", str(tmp_path), "--retries", "1"]
        )
        == 0
    )
    assert read_json_folder(tmp_path / "out") == [{"id": "early"}, {"id": "late"}]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("parallel", [False, True])
def test_retry_appends_each_record_exactly_once(tmp_path, monkeypatch, parallel):
    write_lines(tmp_path / "in" / "file.json", [{"id": 1}])
    # The second sink fails as long as a regular file occupies its parent directory's path.
    (tmp_path / "blocked").touch()
    sleep_callbacks = iter([lambda: None, (tmp_path / "blocked").unlink])
    monkeypatch.setattr(
        "feedsieve.plans.retry.sleep", lambda _seconds: next(sleep_callbacks)()
    )
    sinks = [
        compose.sink("feed", path, "JSON", saveMode="append")
        for path in ("out", "blocked/out")
    ]
    dataflow = compose.dataflow("a", [compose.source("feed", "in", "JSON")], [], sinks)
    spec_path = tmp_path / "spec.json"
    spec_path.write_text(
        json.dumps(compose.spec(dataflow | {"parallelSinks": parallel}))
    )
    assert (
        cli.main(
            ["--config", str(spec_path), "--root", str(tmp_path), "--retries", "2"]
        )
        == 0
    )
    for folder in ("out", "blocked"):
        assert read_json_folder(tmp_path / folder) == [{"id": 1}]


def test_spec_check_resolves_rules_from_custom_registry(tmp_path):
    step = compose.validate(
        "checked", "feed", validations_for({"number": ["digitsOnly"]})
    )
    spec = compose.spec(
        compose.dataflow("own", [compose.source("feed", "in", "JSON")], [step])
    )
    (tmp_path / "spec.json").write_text(json.dumps(spec))
    check_args = ["--config", str(tmp_path / "spec.json"), "--check"]
    registry = "feedsieve.policies.checks.extensions:POLICY_REGISTRY"
    assert (cli.main(check_args), cli.main([*check_args, "--registry", registry])) == (
        1,
        0,
    )


def test_help_lists_every_job_with_full_sentence_summary(capsys):
    with pytest.raises(SystemExit):
        jobs_cli.main(["--help"])
    help_text = capsys.readouterr().out
    for name, job in discover_jobs().items():
        assert name in help_text
        assert get_job_summary(job).endswith(".")


def test_job_accepts_parameters_and_writes_result(spark, small_feeds, tmp_path):
    output_path = str(tmp_path / "top")
    jobs_cli.main(
        [
            "top_rejected_values",
            small_feeds,
            "--per-field",
            "2",
            "--result",
            output_path,
        ]
    )
    assert {row.place for row in spark.read.parquet(output_path).collect()} == {1, 2}
