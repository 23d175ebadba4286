import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.compare import to_sorted_rows
from tests.rows import (
    RULES,
    append_source_files,
    detail,
    make_source_df,
    invoice,
    receipt,
)
from tillwise.sources import files, schemas
from tillwise.sources.readers import Source
from tillwise.sources.scratch import (
    CHECKPOINT_SETTING,
    generate_scratch_path,
    get_scratch_folder,
)
from tillwise.streaming import jobs
from tillwise.streaming.runner import drain


def test_schema_mismatch_reports_all_invalid_columns(spark, tmp_path):
    df = (
        make_source_df(spark, "receipts", [receipt()])
        .drop("mid")
        .withColumn("job_id", lit(23))
    )
    df.write.parquet(str(tmp_path / "receipts"))
    source = Source(str(tmp_path / "receipts"), schemas.RECEIPTS)
    for read in (source.read, source.stream):
        with pytest.raises(
            schemas.SchemaMismatch,
            match="job_id is int, expected string; column mid is missing",
        ):
            read(spark)


def test_extra_columns_and_column_order_are_ignored(spark, tmp_path):
    df = make_source_df(spark, "details", [detail()])
    df.select(lit(1).alias("extra"), *reversed(df.columns)).write.parquet(
        str(tmp_path / "details")
    )
    assert to_sorted_rows(
        Source(str(tmp_path / "details"), schemas.DETAILS).read(spark)
    ) == to_sorted_rows(df)


@pytest.mark.parametrize("location", ["", "  ", "/no/such/table"])
def test_missing_table_raises(spark, location):
    with pytest.raises(FileNotFoundError):
        Source(location, schemas.RULES).read(spark)


def test_empty_source_directory_returns_no_rows(spark, tmp_path):
    assert Source(str(tmp_path), schemas.DETAILS).read(spark).count() == 0


def test_catalog_table_supports_batch_and_streaming_reads(spark, tmp_path, store):
    location = append_source_files(
        tmp_path, details=[detail("A"), detail("B")]
    ).details.location
    spark.sql(f"CREATE TABLE catalogued_details USING parquet LOCATION '{location}'")
    source = Source("table:catalogued_details", schemas.DETAILS)
    drain(
        source.stream(spark),
        store,
        "copy",
        lambda batch_df, draft: draft.append("copy", batch_df),
    )
    assert len(to_sorted_rows(source.read(spark))) == 2
    assert to_sorted_rows(store.read("copy")) == to_sorted_rows(source.read(spark))


def test_late_arriving_file_with_old_mtime_is_not_skipped(spark, tmp_path, store):
    source = append_source_files(tmp_path, details=[detail("prompt")]).details
    drain(
        source.stream(spark),
        store,
        "copy",
        lambda batch_df, draft: draft.append("copy", batch_df),
    )
    (late_file,) = Path(
        append_source_files(
            tmp_path / "elsewhere", details=[detail("delayed")]
        ).details.location
    ).iterdir()
    os.utime(late_file, (86_400, 86_400))
    late_file.rename(Path(source.location) / late_file.name)
    drain(
        source.stream(spark),
        store,
        "copy",
        lambda batch_df, draft: draft.append("copy", batch_df),
    )
    assert to_sorted_rows(store.read("copy").select("invoice_number")) == [
        ("delayed",),
        ("prompt",),
    ]


def test_scratch_paths_are_unique_and_under_shared_directory(spark):
    first_path = generate_scratch_path(spark, "work")
    second_path = generate_scratch_path(spark, "work")
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get(CHECKPOINT_SETTING, None) or get_scratch_folder(spark)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_filesystem_requires_checkpoint_directory(spark, master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, sparkUser=lambda: "user"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_folder(
            SimpleNamespace(
                sparkContext=context, conf={}, _jvm=spark._jvm, _jsc=spark._jsc
            )
        )


def test_incremental_run_reads_only_new_file_footers(store, tmp_path, monkeypatch):
    append_source_files(tmp_path, invoices=[invoice("A")])
    jobs.drop_redeliveries(
        append_source_files(tmp_path, invoices=[invoice("B")]), store
    )
    opened_uris = []
    monkeypatch.setattr(
        files, "parquet_layout", lambda spark, uri: opened_uris.append(uri)
    )
    assert (
        jobs.drop_redeliveries(
            append_source_files(tmp_path, invoices=[invoice("C")]), store
        ).count()
        == 3
    )
    assert len(opened_uris) == 1
