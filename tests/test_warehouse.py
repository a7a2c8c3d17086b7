"""Tests for the label lookup file, external tables and saved reports."""

import pytest
from pyspark.sql import functions as F

from changestream import schemas
from changestream.jobs import warehouse
from changestream.plans.inputs import create_scratch_database
from changestream.sources.labels import read_labels, write_labels
from tests.builders import (
    add_file,
    assert_rows,
    make_flag,
    make_df,
    collect_rows,
    make_window_count,
)

WINDOW_COUNTS = [
    make_window_count(0, 0, 3),
    make_window_count(0, 5, 4),
    make_window_count(30, None, 1),
]


@pytest.fixture
def database(spark):
    return create_scratch_database(spark)


@pytest.fixture
def counts(spark):
    return make_df(spark, schemas.WINDOW_COUNT, WINDOW_COUNTS)


def test_labels_round_trip_through_csv(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " outer ",
        'a, "b"',
        "back\\slash\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "#",
        "null",
        "é–ж",
    ]
    labels = [
        (namespace, text or "label", text, text)
        for namespace, text in enumerate(texts, -1)
    ]
    write_labels(make_df(spark, schemas.LABEL, labels), str(tmp_path / "labels"))
    assert_rows(read_labels(spark, str(tmp_path / "labels")), labels)


def test_read_labels_rejects_reordered_columns(spark, tmp_path):
    (tmp_path / "labels.csv").write_text(
        "namespace,type,description,label\n0,content,Articles,Main\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_labels(spark, str(tmp_path / "labels.csv")).collect()


def test_reregistering_external_table_picks_up_new_files(database, tmp_path):
    for expected_count in (1, 2):
        add_file(tmp_path, schemas.BURST_FLAG, [make_flag("ann", 0)])
        assert (
            warehouse.register_flags_table(database, str(tmp_path)).count()
            == expected_count
        )
    assert (
        database.spark.catalog.getTable(f"{database.name}.anomalies").tableType
        == "EXTERNAL"
    )


def test_register_counts_table_flattens_nested_window_bounds(
    database, counts, tmp_path
):
    window = F.struct(
        F.col("window_start").alias("start"), F.col("window_end").alias("end")
    )
    counts.select(window.alias("window"), "namespace", "change_count").write.parquet(
        str(tmp_path / "nested")
    )
    for _ in range(2):
        result_df = warehouse.register_counts_table(
            database, str(tmp_path / "nested"), flat_copy=str(tmp_path / "flat")
        )
    assert_rows(result_df, collect_rows(counts))


def test_mixed_window_schemas_are_flattened_or_raise_clear_error(
    spark, database, counts, tmp_path
):
    mixed_path = str(tmp_path / "mixed")
    window = F.struct(
        F.col("window_start").alias("start"), F.col("window_end").alias("end")
    )
    counts.write.parquet(mixed_path)
    for name in ("window", "time_window"):
        counts.select(window.alias(name), "namespace", "change_count").write.parquet(
            mixed_path, mode="append"
        )
    assert_rows(
        warehouse.read_aggregate(spark, mixed_path).select(*counts.columns),
        collect_rows(counts) * 3,
    )
    assert_rows(
        warehouse.register_counts_table(
            database, mixed_path, flat_copy=str(tmp_path / "flat")
        ),
        collect_rows(counts) * 3,
    )
    with pytest.raises(ValueError, match="nested window bounds"):
        warehouse.register_counts_table(database, mixed_path)


def test_register_counts_table_rejects_existing_managed_table(
    database, counts, tmp_path
):
    database.save(warehouse.COUNTS_TABLE, counts)
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.register_counts_table(database, str(tmp_path))


def test_save_activity_report_overwrites_table_and_previews_latest_rows(
    spark, database, counts, labels, capsys
):
    for preview_rows in (0, 2):
        warehouse.save_activity_report(database, counts, labels, preview_rows)
    report_df = spark.sql(
        f"SELECT namespace, namespace_label, activity_rank FROM {database.name}.enriched_activity"
    )
    assert_rows(report_df, [(0, "Main", 2), (5, None, 1), (None, None, 1)])
    assert (
        spark.sql(
            "SELECT sum(change_count) FROM report_counts JOIN report_labels USING (namespace)"
        ).first()[0]
        == 3
    )
    stdout = capsys.readouterr().out
    assert "only showing top 2 rows" in stdout and "Main" not in stdout


def test_offender_report_keeps_top_20_by_peak_edit_rate(spark, database):
    flags_df = make_df(
        spark,
        schemas.BURST_FLAG,
        [make_flag(f"user{peak}", 0, peak, None) for peak in range(25)],
    )
    for _ in range(2):
        report_df = warehouse.save_offender_report(database, flags_df)
    assert_rows(report_df.select("peak_edits_per_min"), zip(range(5, 25)))
