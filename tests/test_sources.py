"""Tests for readers and writers. All contact details and malformed lines are synthetic."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from aislewise import Warehouse
from aislewise.operators.audience_files import parse_audience_lines
from aislewise.sources import commits, schemas
from aislewise.sources.audience_log import AudienceLog
from aislewise.sources.contact_lists import partitioned_export, read_contact_lists
from aislewise.sources.csv_files import (
    read_csv,
    read_folder_lines,
    resolve_list_input,
    filter_by_file_name,
)
from aislewise.sources.editions import (
    Output,
    current_edition,
    sanitize_for_export,
    publish_edition,
)
from aislewise.sources.folders import list_names, resolve_hadoop_path
from aislewise.sources.scratch import new_scratch_path, scratch_tables
from aislewise.sources.stored_table import PartitionedTable, UpsertTable
from aislewise.sources.warehouse import SchemaMismatch, read_parquet_table
from tests.support import TODAY, rows, stopping_at_commit


def test_schema_check_reports_missing_columns_and_type_mismatches(
    spark, small, tmp_path
):
    small.stores.drop("district_id").withColumn(
        "store_code", F.lit("101")
    ).write.parquet(f"{tmp_path}/stores")
    with pytest.raises(
        SchemaMismatch,
        match="store_code is string, expected bigint; district_id is missing",
    ):
        read_parquet_table(
            spark, f"{tmp_path}/stores", schemas.STORES_SCHEMA, check=True
        )


def test_warehouse_reads_tables_from_catalog(spark, small):
    small.stores.withColumn("extra", F.lit(1)).createOrReplaceGlobalTempView("stores")
    assert rows(Warehouse.from_catalog(spark, "global_temp").stores) == rows(
        small.stores
    )


def test_read_csv_preserves_leading_zeros_and_matches_columns_by_header(
    spark, tmp_path
):
    (tmp_path / "list.csv").write_text('note,sku\n"say ""hi"", twice",007\n')
    assert rows(read_csv(spark, f"{tmp_path}/list.csv", schemas.SKU_FILE_SCHEMA)) == [
        "007"
    ]
    assert rows(resolve_list_input(spark, ["007", "08"], schemas.SKU_FILE_SCHEMA)) == [
        "007",
        "08",
    ]
    with pytest.raises(SchemaMismatch, match="stat_code"):
        read_csv(spark, f"{tmp_path}/list.csv", schemas.STAT_CODE_FILE_SCHEMA)


def test_read_csv_raises_on_unparseable_calendar_date(spark, tmp_path):
    (tmp_path / "calendar.csv").write_text(
        "campaign,start_date,end_date\nFlyer,21/03/2024,\n"
    )
    with pytest.raises(Exception, match="21/03/2024"):
        read_csv(
            spark, f"{tmp_path}/calendar.csv", schemas.CALENDAR_FILE_SCHEMA
        ).collect()


def test_header_line_order_and_file_name_are_preserved_across_splits(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    folder = tmp_path / "Flyer é 04"
    folder.mkdir()
    files = {
        "a+b, 0% fat.csv": [f"{n},x" for n in range(900)],
        "skip.csv": ["1"],
        "notes.txt": ["", "two"],
    }
    for name, lines in files.items():
        (folder / name).write_text(
            "\r\n".join([f"head of {name}", *lines]), encoding="utf-8-sig"
        )

    lines_df = read_folder_lines(spark, str(folder))
    actual = lines_df.orderBy("file_name", "line_no").drop("line_no").collect()
    assert actual == [
        (folder.name, name, f"head of {name}", line)
        for name in sorted(files)
        for line in files[name]
    ]
    assert set(
        rows(filter_by_file_name(lines_df, exclude=["skip.csv"]), "file_name")
    ) == {"a+b, 0% fat.csv"}


def test_parse_audience_lines_sets_reject_reason(build):
    lines = [
        '099000001,"7",1',
        '"1,7,1',
        "1,7",
        "1,1.23E+04,1",
        "1,7,",
        "phone,member_id,subclass_id",
    ]
    common = dict(
        folder="f", file_name="a.csv", header_text='phone,"member_id",subclass_id'
    )
    warehouse = build(
        audience_files=[
            dict(common, line_no=n, line_text=line) for n, line in enumerate(lines)
        ]
    )
    records = (
        parse_audience_lines(warehouse.audience_files).orderBy("line_no").collect()
    )
    assert (records[0].phone, records[0].member_id, records[0].email) == (
        "099000001",
        7,
        None,
    )
    reasons = [
        None,
        "malformed",
        "field_count",
        "bad_member_id",
        "bad_subclass_id",
        "bad_member_id",
    ]
    assert [record.reject_reason for record in records] == reasons


def test_sanitize_for_export_formats_dates_and_nulls_non_finite_values(spark):
    df = spark.sql(
        "SELECT DATE '2024-01-02', explode(array(1.5D, 'NaN'::double, 'Inf'::double, '-Inf'::double))"
    )
    expected = [
        ("2024-01-02", value, "2024-03-20") for value in (1.5, None, None, None)
    ]
    assert sanitize_for_export(df.toDF("day", "value"), TODAY).collect() == expected


def test_publish_edition_replaces_previous_edition_atomically(spark, tmp_path):
    folder = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        current_edition(spark, folder)
    publish_edition(spark, folder, {"kept": spark.range(2), "dropped": spark.range(1)})
    failing_df = spark.sql("SELECT raise_error('lost a table')::int")
    with pytest.raises(Exception, match="lost a table"):
        publish_edition(spark, folder, {"kept": spark.range(9), "bad": failing_df})
    assert current_edition(spark, folder).row_counts == {"dropped": 1, "kept": 2}

    publish_edition(spark, folder, {"kept": Output(spark.range(3), "csv")})
    edition = current_edition(spark, folder)
    assert edition.row_counts == {"kept": 3}
    assert rows(edition.read("kept")) == [0, 1, 2]
    superseded_paths = commits.list_superseded_paths(spark, folder)
    assert superseded_paths[0] == f"{folder}/_commits/0000000001.json"
    assert len(superseded_paths[1:]) == 2 and edition.folder not in superseded_paths


def test_write_commit_rejects_conflicting_writer(spark, tmp_path):
    base_commit = commits.latest_commit(spark, str(tmp_path))
    commits.write_commit(spark, str(tmp_path), base_commit, {"writer": 1})
    with pytest.raises(FileExistsError):
        commits.write_commit(spark, str(tmp_path), base_commit, {"writer": 2})
    assert commits.latest_commit(spark, str(tmp_path)).record == {"writer": 1}


def test_contact_lists_round_trip_edge_case_names_and_values(spark, tmp_path):
    names = ["Flyer 1", "FLYER 1", "Flyer/1", "../1", "", None, "007", "7", "ñ" * 400]
    values = [
        " padded ",
        'a"b,c',
        "two\nlines",
        "cr\r\nlf",
        "",
        "007",
        "#1",
        "back\\",
        "null",
    ]
    records = [(name, value, "099") for name in names for value in [*values, None]]
    df = spark.createDataFrame(records, "campaign string, email string, phone string")
    edition = publish_edition(
        spark,
        str(tmp_path),
        partitioned_export("lists", df, ["campaign"], ["email", "phone"]),
    )
    assert rows(read_contact_lists(edition, "lists"), *df.columns) == rows(df)

    files = list(Path(edition.path("lists")).glob("list=*/*.csv"))
    assert len({file.parent.name.lower() for file in files}) == len(names)
    with files[0].open(newline="") as file:
        header, *data_rows = csv.reader(file)
    assert header == ["email", "phone"]
    assert {email for email, _ in data_rows} == set(values)


@pytest.fixture
def totals(spark, tmp_path):
    return PartitionedTable(
        spark, str(tmp_path), "id bigint, amount bigint", F.col("id") % 2
    )


def make_amounts_df(spark, *ids):
    return spark.tvf.explode(F.lit(list(ids))).select(
        F.col("col").cast("long").alias("id"), F.lit(1).alias("amount")
    )


def test_accumulate_rewrites_only_affected_partitions(spark, totals):
    assert totals.read().isEmpty()
    totals.accumulate(make_amounts_df(spark, 1, 2), ["id"], position=0)
    even_partition_files = totals.read([0]).inputFiles()
    totals.accumulate(make_amounts_df(spark, 1, 3), ["id"], position=1)
    assert rows(totals.read()) == [(1, 2), (2, 1), (3, 1)]
    assert totals.read([0]).inputFiles() == even_partition_files


def test_load_is_applied_exactly_once_after_commit_failure(spark, totals):
    totals.append(make_amounts_df(spark, 1), position=0)
    with stopping_at_commit(totals.folder):
        totals.accumulate(make_amounts_df(spark, 1), ["id"], position=1)
    assert (rows(totals.read()), totals.position()) == ([(1, 1)], 0)
    assert totals.accumulate(make_amounts_df(spark, 1), ["id"], position=1)
    assert not totals.accumulate(make_amounts_df(spark, 1), ["id"], position=1)
    assert not totals.append(make_amounts_df(spark, 1), position=0)
    assert rows(totals.read()) == [(1, 2)]


def test_partition_is_compacted_after_repeated_appends(spark, totals, monkeypatch):
    monkeypatch.setattr("aislewise.sources.stored_table.LOADS_PER_PART", 3)
    for position in range(3):
        totals.append(make_amounts_df(spark, 1, 2), position)
    assert (rows(totals.read(), "id"), totals.position()) == ([1, 1, 1, 2, 2, 2], 2)
    assert len(totals.read().inputFiles()) == 2
    assert (
        sum(
            "/load-" in path
            for path in commits.list_superseded_paths(spark, totals.folder)
        )
        == 3
    )


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("aislewise.sources.stored_table.LOADS_PER_PART", 3)
    table = UpsertTable(spark, str(tmp_path), "id bigint, amount bigint", ["id"])
    expected = {}
    for version, ids in [(0, [1, 2]), (1, [2, 3]), (1, [2, 3]), (2, [1])]:
        table.upsert(
            make_amounts_df(spark, *ids).withColumn("amount", F.lit(-version)), version
        )
        expected |= dict.fromkeys(ids, -version)
        assert rows(table.read()) == sorted(expected.items())


def test_audience_log_upsert_is_idempotent_and_order_independent(
    spark, build, tmp_path
):
    initial = build(
        audience_log=[
            dict(profile=None, phone="old"),
            dict(member_id=2),
            dict(member_id=2),
        ]
    ).audience_log
    corrected = build(
        audience_log=[dict(campaign="FLYER 12", launch_date="2024-02-23", profile=None)]
    ).audience_log
    for name, uploads in {
        "forward": [initial, corrected, corrected],
        "backward": [corrected, initial],
    }.items():
        log = AudienceLog(spark, f"{tmp_path}/{name}")
        for upload in uploads:
            log.upsert(upload)
        assert rows(log.read(), "campaign", "member_id", "launch_date", "phone") == [
            ("FLYER 12", 1, "2024-02-23", "0001"),
            ("FLYER 12", 2, "2024-02-22", "0001"),
        ]


def test_audience_log_writes_preserve_other_campaigns_in_same_partition(
    spark, build, tmp_path, monkeypatch
):
    monkeypatch.setattr("aislewise.sources.audience_log.CAMPAIGN_BUCKETS", 1)
    log = AudienceLog(spark, str(tmp_path))
    log.start_from(
        build(
            audience_log=[dict(campaign="Other"), dict(campaign="Other")]
        ).audience_log
    )
    log.upsert(build(audience_log=[{}, {}]).audience_log)
    assert rows(log.read(), "campaign", "member_id") == [
        ("FLYER 12", 1),
        ("Other", 1),
        ("Other", 1),
    ]
    log.replace_campaigns(build(audience_log=[dict(member_id=2)]).audience_log)
    assert rows(log.read(), "campaign", "member_id") == [
        ("Flyer 12", 2),
        ("Other", 1),
        ("Other", 1),
    ]


def test_audience_log_append_deduplicates_ignoring_campaign_case(
    spark, build, tmp_path
):
    log = AudienceLog(spark, str(tmp_path))
    messages = build(audience_log=[{}]).audience_log
    log.upsert(messages)
    log.append(messages)
    assert rows(log.read(), "campaign") == ["FLYER 12"]


def test_scratch_dir_is_under_checkpoint_dir_and_deleted_on_exit(spark):
    scratch_dir = new_scratch_path(spark, "x").rpartition("/")[0]
    assert scratch_dir.startswith(
        f"{spark.conf.get('spark.checkpoint.dir')}/aislewise-"
    )
    fs, path = resolve_hadoop_path(spark, scratch_dir)
    assert fs.cancelDeleteOnExit(path) and fs.deleteOnExit(path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master, monkeypatch, tmp_path):
    monkeypatch.setenv("AISLEWISE_SCRATCH_DIR", str(tmp_path))
    fake_context = SimpleNamespace(
        master=master, applicationId="test", getCheckpointDir=lambda: None
    )
    fake_spark = SimpleNamespace(conf={}, sparkContext=fake_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_spark, "x")


def test_scratch_path_does_not_require_checkpoint_dir_in_local_mode(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        "aislewise.sources.scratch.CHECKPOINT_SETTING", "spark.never.set"
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setenv("AISLEWISE_SCRATCH_DIR", str(tmp_path))
    assert new_scratch_path(spark, "x").startswith(f"{tmp_path}/aislewise-")

    monkeypatch.delenv("AISLEWISE_SCRATCH_DIR")
    assert new_scratch_path(spark, "x").startswith(
        f"{spark.conf.get('spark.sql.warehouse.dir')}/aislewise-"
    )
    with scratch_tables(spark) as materialize:
        assert materialize(spark.range(3)).count() == 3


def test_nested_scratch_context_deletes_only_its_own_tables(spark):
    with scratch_tables(spark) as materialize_outer:
        outer_df = materialize_outer(spark.range(3))
        with scratch_tables(spark) as materialize_inner:
            inner_dir = (
                materialize_inner(spark.range(2)).inputFiles()[0].rpartition("/")[0]
            )
            assert list_names(spark, inner_dir)
        assert not list_names(spark, inner_dir)
        assert outer_df.count() == 3
