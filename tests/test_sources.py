"""Tests for CSV ingestion and table writes. All malformed lines are synthetic test data."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from covey.sources.delimited import validate_lines, read_csv, read_feed, read_lines
from covey.sources.layouts import NULL_TOKENS, STOCK_WEEKS, CsvFeed
from covey.sources.output import Output, safe_partition_column
from covey.sources.tables import CSV, Source
from tests.support import collect_sorted_tuples

FEED = CsvFeed(
    "test", {"name": "string", "count": "int", "share": "double"}, "name,count,share"
)


def validate_files(spark, files, feed=FEED):
    lines = [
        (file_id, line_no, line)
        for file_id, file in enumerate(files)
        for line_no, line in enumerate(file, 1)
    ]
    return validate_lines(
        spark.createDataFrame(lines, "file_id long, line_no int, line_text string"),
        feed,
    ).materialized()


def test_fields_are_split_trimmed_and_cast(spark):
    cases = {
        "a,1,2.5": ("a", 1, 2.5),
        "  a ,  -1 , 1e-2 ": ("a ", -1, 0.01),
        ' "a, ""b""" ,"2",3': ('a, "b" ', 2, 3.0),
        '5" disk,NA,NULL': ('5" disk', None, None),
        '"",,': (None, None, None),
        "na,N/A,NaN": ("na", None, None),
        "?,2147483647,0": ("?", 2147483647, 0.0),
        '"' + 'é,""' * 20_000 + '",1,1': ('é,"' * 20_000, 1, 1.0),
    }
    accepted_df = validate_files(spark, [[FEED.header, *cases]]).accepted()
    assert [row[2:] for row in collect_sorted_tuples(accepted_df)] == list(
        cases.values()
    )


def test_malformed_lines_are_rejected_with_reason(spark):
    cases = {
        'a,1,"cut off': "unclosed quote",
        '"a"",1,2': "unclosed quote",
        "a,1": "2 fields, not 3",
        "a,1,2,": "4 fields, not 3",
        "a,?,2": "unreadable count",
        "a,1.0,2": "unreadable count",
        "a,2147483648,2": "unreadable count",
        "a,+1,2": "unreadable count",
        "a,1,Infinity": "unreadable share",
        "a,1,1e999": "unreadable share",
        "a,1,1 200": "unreadable share",
        ",1,2": "missing name",
    }
    validated = validate_files(
        spark, [[FEED.header, *cases, None, "", "   "]], replace(FEED, key="name")
    )
    assert [
        reason
        for _, reason in collect_sorted_tuples(
            validated.rejected(), "line_no", "reason"
        )
    ] == list(cases.values())
    assert validated.accepted().isEmpty()


def test_header_mismatch_rejects_only_affected_file(spark):
    validated = validate_files(
        spark,
        [
            [FEED.header.upper(), "a,1,2"],
            [FEED.header, "b,1,2"],
            [None, FEED.header, "c,1,2"],
        ],
    )
    assert collect_sorted_tuples(validated.accepted(), "file_id", "name") == [(1, "b")]
    assert collect_sorted_tuples(validated.rejected(), "file_id", "line_no") == [
        (0, 1),
        (0, 2),
        (2, 2),
        (2, 3),
    ]


def test_line_numbers_are_preserved_across_input_splits(
    spark, configured, tiny_tasks, tmp_path
):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{name}ü,{n},?\r\n\n" for n in range(1, 200, 2)), "utf-8"
        )
    headerless_feed = replace(FEED, header=None, null_tokens=(*NULL_TOKENS, "?"))
    with configured({"spark.sql.files.maxPartitionBytes": 300}):
        rows = collect_sorted_tuples(
            read_feed(spark, str(tmp_path), headerless_feed).accepted()
        )
    assert rows == [
        (file_id, n, f"{name}ü", n, None)
        for file_id, name in enumerate("ab", 1)
        for n in range(1, 200, 2)
    ]


def test_line_numbering_does_not_shuffle_line_text(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text("x\ny\n")
    df_class = type(spark.range(1))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    lines_df = read_lines(spark, str(tmp_path))

    def get_shuffle_outputs(plan):
        node_outputs = (
            [plan.output().toString()] if plan.nodeName() == "Exchange" else []
        )
        return node_outputs + [
            columns
            for i in range(plan.children().size())
            for columns in get_shuffle_outputs(plan.children().apply(i))
        ]

    assert sum("line_text" in df.columns for df in checkpointed_dfs) == 1
    assert not any(
        "line_text" in columns
        for columns in get_shuffle_outputs(
            lines_df._jdf.queryExecution().executedPlan().initialPlan()
        )
    )


def test_source_reads_csv_with_custom_header(spark, tmp_path):
    header = ",".join(f"field {i}" for i in range(16))
    (tmp_path / "weeks.csv").write_text(
        f'{header}\n1,ZZ,1/6/2023,"$1,200.10",$2,$1,$2,900,1.5,,,$2,$3,-4.4,26,0.18\nshort\n'
    )
    accepted_df, rejected_df = Source(str(tmp_path), CSV, header).read(
        spark, STOCK_WEEKS
    )
    assert accepted_df.dtypes == list(STOCK_WEEKS.columns.items())
    assert collect_sorted_tuples(
        accepted_df, "row_id", "open_price", "previous_weeks_volume"
    ) == [(2**32 + 2, "$1,200.10", None)]
    assert collect_sorted_tuples(rejected_df, "line_no", "line_text") == [(3, "short")]


def test_schema_is_inferred_without_layout(spark, tmp_path):
    (tmp_path / "days.csv").write_text(
        "D-2/5/23, 41000,?, 7.5\n\nD-3/5/23, NA,3, 8\n\n"
    )
    days_df = read_csv(
        spark,
        str(tmp_path),
        ["day", "flow-in", "zinc", "acidity"],
        null_tokens=["?"],
        key=0,
    )
    assert days_df.dtypes == [
        ("id", "string"),
        ("flow-in", "bigint"),
        ("zinc", "bigint"),
        ("acidity", "double"),
    ]
    assert collect_sorted_tuples(days_df) == [
        ("D-2/5/23", 41000, None, 7.5),
        ("D-3/5/23", None, 3, 8.0),
    ]
    assert read_csv(spark, str(tmp_path)).count() == 1


def test_replace_overwrites_table_only_on_success(spark, tmp_path):
    output = Output(spark, str(tmp_path / "out put"))
    output.replace("numbers", spark.range(5))
    output.replace("numbers", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        output.replace(
            "numbers",
            spark.range(9).select(
                when(col("id") < 8, col("id")).otherwise(raise_error("stopped"))
            ),
        )
    assert collect_sorted_tuples(output.read("numbers")) == [(0,), (1,)]
    output.replace("numbers", spark.range(1))
    assert collect_sorted_tuples(spark.read.parquet(*output.folders("numbers"))) == [
        (0,)
    ]


def test_manifest_lists_active_folders_and_store_tolerates_truncated_manifest(
    spark, output
):
    output.replace("numbers", spark.range(5))
    output.replace("numbers", spark.range(2))
    manifest = Path(output.location("numbers"), "manifest.json")
    active_folders = [
        str(manifest.with_name(folder))
        for folder in json.loads(manifest.read_text())["folders"]
    ]
    assert collect_sorted_tuples(spark.read.parquet(*active_folders)) == [(0,), (1,)]
    manifest.write_text('{"fold')
    assert output.folders("numbers") == active_folders


def test_reading_missing_table_raises_unless_schema_is_given(output):
    assert output.read("absent", schema="id long").isEmpty()
    with pytest.raises(FileNotFoundError):
        output.read("absent")


def test_batch_replay_is_idempotent_and_upserts_are_compacted(spark, output):
    for batch_id in (0, 1, 1, 0):
        output.append(
            "log", spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    assert collect_sorted_tuples(output.read("log")) == [(0,), (1,)]
    for batch_id in (*range(18), 3):
        output.upsert(
            "latest",
            spark.sql(f"SELECT {batch_id % 4} AS key, {batch_id} AS value"),
            ["key"],
            batch_id,
        )
    assert collect_sorted_tuples(output.read("latest", ["key"])) == [
        (0, 16),
        (1, 17),
        (2, 14),
        (3, 15),
    ]
    assert len(output.folders("latest")) == 3


def test_appends_use_tiered_compaction(spark, output, monkeypatch):
    monkeypatch.setattr("covey.sources.output._MAX_FOLDERS", 3)
    for batch_id in (*range(9), 8, *range(9, 13), 2):
        output.append(
            "log", spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    assert collect_sorted_tuples(output.read("log")) == [
        (batch_id,) for batch_id in range(13)
    ]
    assert [spark.read.parquet(folder).count() for folder in output.folders("log")] == [
        9,
        3,
        1,
    ]


def test_partition_values_map_to_unique_path_safe_names(spark):
    values = ["plain", "", "a/b", "a_b", "é", "x" * 300, "x" * 301]
    names = [
        name
        for (name,) in spark.createDataFrame(zip(values), "t string")
        .select(safe_partition_column("t"))
        .collect()
    ]
    assert names[0] == "plain" and len(set(names)) == len(values)
    assert all(
        name.isascii() and 0 < len(name) < 100 and "/" not in name for name in names
    )
