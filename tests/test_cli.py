"""End-to-end tests for the CLI commands, from argument parsing to sink output."""

import pytest
from pyspark.errors import PySparkException

from streamguard.batch import ingest
from streamguard.cli import build_parser, live, main
from streamguard.cli.places import Places
from streamguard.models.logistic import Logistic
from streamguard.settings import TICK_INTERVAL
from streamguard.sinks.tables import SnapshotTable
from streamguard.sources import schemas
from streamguard.sources.archive import Archive
from tests.support import (
    make_access_row,
    append_rows,
    at,
    make_access_burst,
    make_dataframe,
    make_topic_rows,
    make_record,
    rows_of,
)

LINES = "{archive}/access_lines.parquet"
MESSAGES = "{archive}/behavior_messages.parquet"
WORDS = "{archive}/word_lines.parquet"
ENTRIES = "{archive}/denylist_entries.parquet"

# Each streaming command with its arguments, and its expected output row count for the archive below.
STREAMING_CASES = [
    (f"gate --source {LINES} --denylist {ENTRIES}", 12),
    (
        f"gate --source {LINES} --denylist {ENTRIES} --edits {{archive}}/denylist_changes.parquet",
        2,
    ),
    (
        f"feedback --source {LINES} --denylist {ENTRIES} --limit 1 --window 60 --delay 0",
        2,
    ),
    (f"counts --source {LINES}", 2),
    (f"alerts --source {LINES} --limit 2", 1),
    (f"board --source {LINES} --denylist {ENTRIES} --limit 1", 3),
    (f"heavy-names --source {LINES}", 3),
    (f"attention --source {MESSAGES} --timeout 600", 2),
    (f"attention --source {MESSAGES} --wall-clock", 1),
    (f"publish --source {MESSAGES} --renew", 2),
    (f"endings --source {MESSAGES}", 1),
    (f"publish-windows --source {MESSAGES} --window 3600", 1),
    (f"averages --source {MESSAGES} --slide 100", 6),
    (f"active --source {MESSAGES}", 2),
    (f"sessions --source {MESSAGES} --gap 600", 1),
    (f"clean-attention --source {MESSAGES} --denylist {ENTRIES}", 1),
    (f"bursts --source {LINES} --messages {MESSAGES} --quarantine console", 1),
    (f"mirror --source {MESSAGES}", 3),
    (f"dedup --source {MESSAGES} --lateness 60", 2),
    (f"words --source {WORDS} --window 1", 3),
    (f"word-totals --source {WORDS} --mode update", 2),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, substituting paths for `{archive}` and `{tmp}`."""
    later_rows = [make_access_row(line, 600) for line in ("3 cy", "1 ann", "?")]
    archive = append_rows(
        tmp_path / "archive",
        access_lines=[
            *make_access_burst("2 bob", 0),
            make_access_row("3 cy", 0),
            *later_rows,
        ],
        behavior_messages=make_topic_rows(
            make_record("p", 2, seconds, sender="bob") for seconds in (0, 0, 400)
        ),
        word_lines=[make_access_row("a,b", 0), make_access_row("a", 1)],
        denylist_entries=[(1, "ann")],
        denylist_changes=[(1, 2, "bob", "add", at(5))],
    )
    return lambda command: main(
        [arg.format(archive=archive, tmp=tmp_path) for arg in command.split()]
    )


def test_all_streaming_commands_are_covered():
    assert {command.split()[0] for command, _ in STREAMING_CASES} == set(live.COMMANDS)


@pytest.mark.parametrize(
    "command, rows",
    STREAMING_CASES,
    ids=[command.split()[0] for command, _ in STREAMING_CASES],
)
def test_streaming_command_writes_expected_row_count(
    spark, run, tmp_path, command, rows
):
    run(command + " --sink {tmp}/out --checkpoint {tmp}/checkpoint --once")
    assert spark.read.parquet(str(tmp_path / "out")).count() == rows


def test_file_sink_rejects_batches_from_another_checkpoint(run):
    mirror_command = (
        f"mirror --source {MESSAGES} --sink {{tmp}}/out --once --checkpoint {{tmp}}/"
    )
    for _ in range(2):
        run(mirror_command + "first")
    with pytest.raises(ValueError, match="another checkpoint"):
        run(mirror_command + "second")


def test_socket_source_cannot_be_read_twice(run):
    with pytest.raises(ValueError, match="second time"):
        run(
            "alerts --source socket://localhost:9999 --quarantine console --checkpoint {tmp}/checkpoint"
        )


def test_text_source_is_filtered_by_text_denylist_to_console(run, tmp_path, capsys):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "today.txt").write_text("1 ann\n2 bob\n")
    (tmp_path / "list.txt").write_text("ann\n")
    run(
        "gate --source text:{tmp}/lines --denylist text:{tmp}/list.txt --checkpoint {tmp}/checkpoint --once"
    )
    stdout = capsys.readouterr().out
    assert "bob" in stdout and "ann" not in stdout


def test_console_prints_all_rows_and_backlog_is_split_into_batches(
    run, tmp_path, capsys
):
    append_rows(
        tmp_path / "archive",
        word_lines=[
            make_access_row(",".join(f"word{index}" for index in range(50)), 9)
        ],
    )
    run(
        f"words --source {WORDS} --checkpoint {{tmp}}/checkpoint --once --batch-bytes 1"
    )
    stdout = capsys.readouterr().out
    assert "Batch 1: 52 rows" in stdout and all(
        f" word{index} " in stdout for index in range(50)
    )


def test_feedback_board_shows_violation_before_window_closes(spark, run, tmp_path):
    feedback_command = f"feedback --source {LINES} --denylist {ENTRIES} --delay 3600"
    run(
        feedback_command
        + " --sink {tmp}/out --board {tmp}/board --checkpoint {tmp}/checkpoint --once"
    )
    assert rows_of(SnapshotTable(spark, f"{tmp_path}/board").read()) == [
        (2, "bob", at(0), 10)
    ]
    assert spark.read.parquet(f"{tmp_path}/out").isEmpty()


def test_board_command_rejects_delay_option():
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            "board --source in --denylist list --checkpoint here --delay 5".split()
        )


def test_feedback_and_filter_share_jdbc_denylist(spark, run, tmp_path, database):
    # Dummy credentials for this test only.
    credentials = {"user": "shop", "password": "not-a-secret"}
    entries_df = spark.range(1).selectExpr("1 AS id", "'ann' AS who")
    entries_df.write.option("createTableColumnTypes", "who VARCHAR(50)").jdbc(
        database, "denied", properties=credentials
    )
    (tmp_path / "login").write_text(
        "".join(f"--jdbc-option={key}={value}\n" for key, value in credentials.items())
    )
    denylist_args = (
        f" --denylist {database}#denied --list-columns id who @{{tmp}}/login"
    )

    run(
        f"feedback --source {LINES} --checkpoint {{tmp}}/checkpoint --once"
        + denylist_args
    )
    run("filter --archive {archive} --table {tmp}/passed" + denylist_args)
    assert rows_of(SnapshotTable(spark, str(tmp_path / "passed")).read()) == [
        (3, "cy", at(0)),
        (3, "cy", at(600)),
    ]


def test_load_quarantines_invalid_row_or_fails_in_strict_mode(spark, run, tmp_path):
    load_command = "load access_lines --archive {archive} --table {tmp}/out"
    table = SnapshotTable(spark, f"{tmp_path}/out")
    run(load_command)
    assert ingest.get_valid_rows(table).count() == 13
    assert rows_of(ingest.get_quarantined_rows(table)) == [
        (*make_access_row("?", 600), "field_count")
    ]
    run(load_command + " --strict --delivery 2025-03-01T12:00")
    with pytest.raises(PySparkException, match="field_count"):
        run(load_command + " --strict --delivery 2025-03-01T12:10")
    assert table.read().count() == 11


def test_saved_models_score_without_training(spark, run, tmp_path):
    SnapshotTable(spark, f"{tmp_path}/weights").replace(
        Logistic({"intercept": 1, "collected": 10}).to_table(spark)
    )
    run(
        f"dedup --source {MESSAGES} --weights {{tmp}}/weights --sink {{tmp}}/out --checkpoint {{tmp}}/c --once"
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/out").select("score")) == [
        (20,),
        (20,),
    ]

    SnapshotTable(spark, f"{tmp_path}/model").replace(
        Logistic({"intercept": 0, "volume": 1}).to_table(spark)
    )
    run("risks --archive {archive} --model {tmp}/model --table {tmp}/risks")
    risk_by_name = dict(
        rows_of(spark.read.parquet(f"{tmp_path}/risks").select("name", "risk"))
    )
    assert risk_by_name == pytest.approx({"ann": 1 / 2, "bob": 10 / 11, "cy": 2 / 3})


def test_batch_commands_find_and_denylist_offenders_with_custom_rate_limit(
    spark, run, tmp_path
):
    run(
        "sliding-offenders --archive {archive} --limit 2 --window 900 --slide 900 --offset 840 --table {tmp}/out"
    )
    offenders_df = SnapshotTable(spark, f"{tmp_path}/out").read()
    assert rows_of(offenders_df) == [
        (2, "bob", at(-60), at(840), 10),
        (3, "cy", at(-60), at(840), 2),
    ]
    run(
        f"list-offenders --archive {{archive}} --denylist {ENTRIES} --journal {{tmp}}/j --limit 2 --window 3600"
    )
    assert rows_of(Archive(spark, f"{tmp_path}/archive").entries()) == [
        (1, "ann"),
        (2, "bob"),
        (3, "cy"),
    ]


def test_runs_query_by_name(run, capsys):
    run("query denylist_consolidate --archive {archive} --work {tmp}/work")
    assert "ann" in capsys.readouterr().out


def test_trigger_defaults_to_tick_interval():
    assert (
        build_parser().parse_args("words --source in --checkpoint here".split()).trigger
        == TICK_INTERVAL
    )


def test_socket_source_is_stream_with_line_schema(spark):
    stream_df = Places(spark).lines("socket://localhost:9999")
    assert (
        stream_df.isStreaming
        and stream_df.dtypes == make_dataframe(spark, schemas.LINE_SCHEMA, []).dtypes
    )


@pytest.mark.parametrize("place", ["kafka://broker:9092", "jdbc:derby:memory:shop"])
def test_sink_uri_without_topic_or_table_is_rejected(spark, place):
    with pytest.raises(ValueError):
        Places(spark).sink(place)
