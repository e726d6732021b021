"""Test spec execution: sink output, run reports and failure handling."""

import gzip
from functools import partial

import pytest
from pyspark.sql.functions import udf

from feedsieve import BUILT_IN, DataflowError, SpecError, run_spec, run_with_retries
from feedsieve import validations_for as checks
from feedsieve.plans import compose
from feedsieve.plans.retry import StopOnce
from feedsieve.registry import VERSIONED_PARQUET_REGISTRY
from feedsieve.sources.formats import Format
from tests.support import (
    counting_rows_read,
    read_json_folder,
    watching_stages,
    write_lines,
)

# Synthetic test records.
PEOPLE = [{"id": 1, "age": 30}, {"id": 2, "age": 12}, {"id": 3, "age": 130}, {"id": 4}]
FEED_SOURCE = compose.source("feed", "in", "JSON")
ADULT_VALIDATION = compose.validate("adult", "feed", checks({"age": ["minAge18"]}))
OK_AND_KO_SINKS = [
    compose.sink("adult_ok", "good", "JSON"),
    compose.sink("adult_ko", "bad", "JSON"),
]


def make_flow(
    steps=(ADULT_VALIDATION,),
    sinks=OK_AND_KO_SINKS,
    source=FEED_SOURCE,
    name="people",
    **settings,
):
    return compose.dataflow(name, [source], steps, sinks, **settings)


@pytest.fixture
def run(spark, tmp_path):
    write_lines(tmp_path / "in" / "a.json", PEOPLE[:3])
    write_lines(tmp_path / "in" / "b.json", PEOPLE[3:])

    def run_flows(*flows, **settings):
        return run_spec(spark, compose.spec(*flows), root=str(tmp_path), **settings)

    return run_flows


@pytest.fixture
def ids(tmp_path):
    return lambda folder: [
        record["id"] for record in read_json_folder(tmp_path / folder)
    ]


@pytest.mark.parametrize("parallel", [False, True])
def test_records_are_routed_and_counted(run, ids, tmp_path, parallel):
    (report,) = run(make_flow(parallel_sinks=parallel))
    errors = {
        "validation_errors": {"age.minAge18": "Field 'age' failed rule 'minAge18'"}
    }
    assert ids("good") == [1, 3]
    assert read_json_folder(tmp_path / "bad") == [
        PEOPLE[1] | errors,
        PEOPLE[3] | errors,
    ]
    assert report.source_columns == {"feed": 2}
    assert report.steps == [("adult", 2, 2)]
    assert [write.records for write in report.writes] == [2, 2]


@pytest.mark.parametrize(
    "written", [[], ["alive_ok"], ["alive_ko"], ["adult_ko", "alive_ko"]]
)
def test_chained_step_counts_are_independent_of_sinks(run, written):
    max_age_step = compose.validate("alive", "adult_ok", checks({"age": ["maxAge100"]}))
    (report,) = run(
        make_flow(
            [ADULT_VALIDATION, max_age_step],
            [compose.sink(name, name, "JSON") for name in written],
        )
    )
    assert report.steps == [("adult", 2, 2), ("alive", 1, 1)]


def test_sink_paths_share_timestamp_and_step_can_reuse_input_name(run, tmp_path):
    timestamp_step = compose.add_fields(
        "adult_ok", "adult_ok", {"at": "current_timestamp"}
    )
    run(
        make_flow(
            [ADULT_VALIDATION, timestamp_step],
            [compose.sink("adult_ok", ["one", "two"], "JSON")],
        )
    )
    first_rows = read_json_folder(tmp_path / "one")
    second_rows = read_json_folder(tmp_path / "two")
    assert first_rows == second_rows
    assert len(first_rows) == 2 and first_rows[0]["at"] == first_rows[1]["at"]


def test_step_supports_custom_rules_and_strict_mode(run, ids, tmp_path):
    write_lines(tmp_path / "in" / "c.json", [{"id": 5, "age": "ten"}])
    make_step = partial(
        compose.validate,
        reads="feed",
        validations=checks({"age": ["young"]}),
        ruleDefinitions=[{"name": "young", "max": 25}],
    )
    sinks = [compose.sink(f"{name}_ok", name, "JSON") for name in ("lenient", "strict")]
    run(make_flow([make_step("lenient"), make_step("strict", strict=True)], sinks))
    assert (ids("lenient"), ids("strict")) == ([2, 5], [2])


@pytest.mark.parametrize(("cache", "passes"), [(None, 1), (False, 2)])
def test_text_source_is_read_once_unless_caching_is_disabled(spark, run, cache, passes):
    row_counter = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda _: row_counter.add(1), "string")
    registry = BUILT_IN.with_field_functions(note=lambda _clock: counting_udf("id"))
    steps = [compose.add_fields("feed", "feed", {"noted": "note"})]
    sinks = [compose.sink("feed", path, "JSON") for path in ("one", "two")]
    run(make_flow(steps, sinks, FEED_SOURCE | {"cache": cache}), registry=registry)
    assert row_counter.value == passes * len(PEOPLE)


def test_additional_sink_paths_copy_first_output_without_rescanning_source(
    spark, run, tmp_path
):
    spark.range(1000).selectExpr("id", "id - 972 AS age").write.parquet(
        str(tmp_path / "typed")
    )
    parquet_source = compose.source("feed", "typed", "PARQUET")
    with counting_rows_read(spark) as single_path_rows_read:
        run(
            make_flow(
                sinks=[compose.sink("adult_ok", "a", "JSON")], source=parquet_source
            )
        )
    with counting_rows_read(spark) as multi_path_rows_read:
        run(
            make_flow(
                sinks=[compose.sink("adult_ok", ["a", "b", "c"], "JSON")],
                source=parquet_source,
            )
        )
    assert multi_path_rows_read() == single_path_rows_read() + 2 * 10
    assert read_json_folder(tmp_path / "c") == read_json_folder(tmp_path / "a") != []


def test_first_sink_path_with_glob_characters_is_not_used_as_copy_source(run, ids):
    run(make_flow(sinks=[compose.sink("adult_ok", ["[i]n-copy", "second"], "JSON")]))
    assert ids("second") == [1, 3]


def test_chained_steps_scan_cached_source_once_and_preserve_columns(
    spark, run, tmp_path
):
    spark.range(1000).selectExpr("id", "id % 200 AS age").write.parquet(
        str(tmp_path / "typed")
    )
    parquet_source = compose.source("feed", "typed", "PARQUET", cache=True)
    max_age_step = compose.validate("alive", "adult_ok", checks({"age": ["maxAge100"]}))
    sinks = [
        compose.sink(name, name, "PARQUET")
        for name in ("adult_ko", "alive_ko", "alive_ok")
    ]
    with counting_rows_read(spark) as rows_read:
        (report,) = run(
            make_flow([ADULT_VALIDATION, max_age_step], sinks, parquet_source)
        )
    assert 1000 <= rows_read() < 1100
    assert report.steps == [("adult", 910, 90), ("alive", 415, 495)]
    columns = [
        spark.read.parquet(str(tmp_path / sink["name"])).columns for sink in sinks
    ]
    assert columns == [["id", "age", "validation_errors"]] * 2 + [["id", "age"]]


def test_rerun_reads_new_files_and_overwrites_output(run, ids, tmp_path):
    run(make_flow())
    write_lines(tmp_path / "in" / "c.json", [{"id": 5, "age": 50}])
    run(make_flow())
    assert ids("good") == [1, 3, 5]


def test_downstream_dataflows_read_upstream_output_and_are_skipped_after_failure(
    run, ids, tmp_path
):
    def make_copy_flow(name, source, target):
        return make_flow(
            [],
            [compose.sink("feed", target, "JSON")],
            FEED_SOURCE | {"path": source},
            name,
        )

    with pytest.raises(DataflowError, match="'broken'") as exc_info:
        run(
            make_flow(),
            make_copy_flow("a", "good", "a"),
            make_copy_flow("broken", "nowhere", "b"),
            make_copy_flow("c", "good", "c"),
        )
    assert [report.dataflow for report in exc_info.value.completed] == ["people", "a"]
    assert ids("a") == [1, 3]
    assert not (tmp_path / "c").exists()


def test_missing_column_fails_before_any_write(run, tmp_path):
    height_step = compose.validate("tall", "feed", checks({"height": ["positive"]}))
    with pytest.raises(DataflowError, match="height"):
        run(make_flow([ADULT_VALIDATION, height_step]))
    assert not (tmp_path / "good").exists()


def test_invalid_regex_preserves_existing_output(run, ids):
    run(make_flow())
    invalid_rules = [{"name": "adult", "pattern": "[2-9"}]
    step = compose.validate(
        "adult", "feed", checks({"age": ["adult"]}), ruleDefinitions=invalid_rules
    )
    with pytest.raises(DataflowError, match=r"\[2-9"):
        run(make_flow([step]))
    assert ids("good") == [1, 3]


def test_versioned_table_can_be_both_source_and_sink(run, ids):
    def make_table_source(**options):
        return compose.source("feed", "table", "versioned_parquet", options=options)

    run(
        make_flow([], [compose.sink("feed", "table", "versioned_parquet")]),
        make_flow(
            sinks=[compose.sink("adult_ok", "table", "versioned_parquet")],
            source=make_table_source(),
        ),
        make_flow([], [compose.sink("feed", "now", "JSON")], make_table_source()),
        make_flow(
            [], [compose.sink("feed", "then", "JSON")], make_table_source(versionAsOf=0)
        ),
        registry=VERSIONED_PARQUET_REGISTRY,
    )
    assert (ids("now"), ids("then")) == ([1, 3], [1, 2, 3, 4])


def test_unavailable_format_fails_before_any_write(spark, run, tmp_path):
    if BUILT_IN.formats["DELTA"].is_available(spark):
        pytest.skip("Delta is installed")
    with pytest.raises(DataflowError, match="'delta' needs a Spark package"):
        run(make_flow(sinks=[*OK_AND_KO_SINKS, compose.sink("feed", "table", "DELTA")]))
    assert not (tmp_path / "good").exists()


@pytest.mark.parametrize(
    ("source", "target"),
    [
        ("in", "in"),
        ("in/a.json", "in"),
        ("in", "in/out"),
        ("i*/*.json", "in"),
        ("{x/y,in}", "in"),
    ],
)
def test_sink_cannot_overwrite_source(run, tmp_path, source, target):
    with pytest.raises(DataflowError, match="would overwrite source 'feed'"):
        run(
            make_flow(
                sinks=[compose.sink("feed", target, "JSON")],
                source=FEED_SOURCE | {"path": source},
            )
        )
    assert (tmp_path / "in" / "a.json").exists()


def test_appending_to_source_does_not_affect_later_sinks(run, ids):
    run(
        make_flow(
            sinks=[
                compose.sink("adult_ok", "in", "JSON", saveMode="append"),
                *OK_AND_KO_SINKS,
            ]
        )
    )
    assert ids("good") == [1, 3]


def test_sinks_support_partition_by_and_num_files(run, ids, tmp_path):
    sinks = [
        compose.sink("adult_ok", "by-age", "JSON", partitionBy=["age"]),
        compose.sink("feed", "single", "JSON", numFiles=1),
    ]
    run(make_flow(sinks=sinks))
    assert (ids("by-age/age=30"), ids("by-age/age=130")) == ([1], [3])
    assert len(list((tmp_path / "single").glob("part-*"))) == 1
    assert ids("single") == [1, 2, 3, 4]


def test_single_file_output_matches_multi_file_output(run, tmp_path):
    write_lines(tmp_path / "in" / "c.json", [{"id": 5, "a.b": {"é": ["x\ny", None]}}])
    options = {"compression": "gzip", "ignoreNullFields": False}
    sinks = [
        compose.sink("adult_ko", "many", "JSON", options=options),
        compose.sink("adult_ko", "one", "JSON", options=options, numFiles=1),
    ]
    run(make_flow(sinks=sinks))
    multi_file_contents, (single_file_content,) = (
        [
            gzip.decompress(file.read_bytes())
            for file in tmp_path.glob(f"{name}/part-*.json.gz")
        ]
        for name in ("many", "one")
    )
    assert sorted(single_file_content.splitlines()) == sorted(
        b"".join(multi_file_contents).splitlines()
    )


def test_single_file_write_reads_compressed_staging_data_without_shuffle(
    spark, run, tmp_path
):
    minors_df = spark.range(50_000, numPartitions=4).selectExpr(
        "id", "pmod(hash(id), 18) AS age"
    )
    minors_df.write.parquet(str(tmp_path / "typed"))
    parquet_source = compose.source("feed", "typed", "PARQUET")
    sink = compose.sink("adult_ko", "one", "JSON", numFiles=1)
    with watching_stages(spark) as stages:
        (report,) = run(make_flow(sinks=[sink], source=parquet_source))
    (file,) = (tmp_path / "one").glob("part-*.json")
    *intermediate_stages, final_stage = (
        stage for stage in stages() if stage.outputRecords()
    )
    assert final_stage.outputRecords() == report.writes[0].records == 50_000
    assert [record["id"] for record in read_json_folder(tmp_path / "one")] == list(
        range(50_000)
    )
    assert final_stage.shuffleReadBytes() == 0
    assert (
        0
        < sum(stage.outputBytes() for stage in intermediate_stages)
        < file.stat().st_size / 20
    )


def test_single_file_write_works_without_shared_scratch_space(
    run, ids, tmp_path, monkeypatch
):
    monkeypatch.setattr("feedsieve.sources.formats.scratch_root", lambda _spark: None)
    monkeypatch.setattr("feedsieve.storage.scratch_root", lambda _spark: None)
    run(make_flow(sinks=[compose.sink("adult_ko", "one", "JSON", numFiles=1)]))
    assert len(list((tmp_path / "one").glob("part-*"))) == 1
    assert ids("one") == [2, 4]


@pytest.mark.parametrize("layout", [{}, {"numFiles": 1}, {"partitionBy": ["age"]}])
def test_empty_result_overwrites_existing_output(run, ids, layout):
    run(make_flow())
    noop_step = compose.validate("adult", "feed", [])
    (report,) = run(
        make_flow([noop_step], [compose.sink("adult_ko", "bad", "JSON", **layout)])
    )
    assert (report.steps, ids("bad")) == ([("adult", 4, 0)], [])


def test_sink_can_use_custom_registered_format(spark, run, tmp_path):
    registry = BUILT_IN.with_formats(orc=Format("orc"))
    run(make_flow(sinks=[compose.sink("adult_ko", "bad", "ORC")]), registry=registry)
    assert spark.read.orc(str(tmp_path / "bad")).count() == 2


def test_retry_completes_interrupted_run(run, ids):
    attempts = run_with_retries(
        partial(run, make_flow(), on_write=StopOnce()), delay_seconds=0
    )
    assert attempts.made == 2
    assert (ids("good"), ids("bad")) == ([1, 3], [2, 4])


@pytest.mark.parametrize(
    ("error", "pauses"),
    [(DataflowError("people", OSError(), []), [300, 300]), (SpecError([]), [])],
)
def test_dataflow_errors_are_retried_twice_and_spec_errors_fail_fast(
    monkeypatch, error, pauses
):
    sleep_calls = []
    monkeypatch.setattr("feedsieve.plans.retry.sleep", sleep_calls.append)

    def fail():
        raise error

    with pytest.raises(type(error)):
        run_with_retries(fail)
    assert sleep_calls == pauses
