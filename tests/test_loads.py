from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.functions import raise_error, to_json

from lakeprep.sources.folders import Inbox
from lakeprep.sources.formats import Delimited
from lakeprep.sources.loads import (
    LoadAbortedError,
    delimited_load,
    document_load,
    read_load_history,
    rejected_files,
    drop_lineage,
)
from tests.helpers import assert_rows_equal, to_tuples, utc

CSV_FORMAT = Delimited(header_records=1, quote='"')
PLANTS_LOAD = delimited_load(
    "garden.plants", "in/", CSV_FORMAT, "name varchar(3), soil decimal(1,0)"
)


def test_invalid_record_rejects_entire_file(land, warehouse):
    # Synthetic, intentionally invalid records mapped to their expected rejection reasons.
    invalid_records = {
        b"a": "record 2: 1 fields, not 2",
        b"a,1,": "record 2: 3 fields, not 2",
        b"abc ,1": "record 2: name does not fit varchar(3)",
        b"a,10": "record 2: soil does not fit decimal(1,0)",
        b"a,1.0": "record 2: soil is no integer",
        b"a, 1": "record 2: soil is no integer",
        b'a,""': "record 2: soil is no integer",
        b'"a,1': "record 2: malformed record",
        b'"a"b,1': "record 2: malformed record",
        b"\xff,1": "record 1: not valid UTF-8",
    }
    files = {
        f"in/{n}": b"h\nok,1\n" + record for n, record in enumerate(invalid_records)
    }
    files |= {
        "in/good": 'h\n🌱🌱🌱,-009\n\n"",\n',
        "in/header": "h\n",
        "in/empty": "",
        "out": "h\nx",
    }
    report = PLANTS_LOAD.run(land(files), warehouse)

    assert (report.files_loaded, report.files_rejected, report.rows_added) == (
        3,
        len(invalid_records),
        2,
    )
    assert_rows_equal(
        report.table.read(),
        [("in/good", 1, "🌱🌱🌱", Decimal(-9)), ("in/good", 2, "", None)],
    )
    reasons_df = rejected_files(report.table).select("relative_path", "reason")
    assert_rows_equal(
        reasons_df,
        [(f"in/{n}", reason) for n, reason in enumerate(invalid_records.values())],
    )
    expected_counts = {
        "wrong_field_count": 2,
        "value_does_not_fit": 2,
        "malformed_value": 3,
    }
    expected_counts |= {"malformed_record": 2, "bad_encoding": 1}
    assert_rows_equal(
        rejected_files(report.table).groupBy("reason_class").count(),
        expected_counts.items(),
    )


def test_files_are_not_reloaded_until_table_is_truncated(land, warehouse):
    load_time = utc("2024-04-15 12:00:00.750")
    table = PLANTS_LOAD.run(
        land({"in/a": "h\na,1", "in/bad": "h\nx"}), warehouse, clock=load_time
    ).table
    folder = land({"in/b": "h\nb,2"})
    assert PLANTS_LOAD.run(folder, warehouse, clock=load_time).rows_added == 1
    version = table.version()
    assert (
        PLANTS_LOAD.run(folder, warehouse).rows_added == 0
        and table.version() == version
    )

    history_df = read_load_history(table).select(
        "relative_path", "load_run", "rows_loaded", "loaded_at"
    )
    noon = utc("2024-04-15 12:00")
    assert_rows_equal(
        history_df, [("in/a", 1, 1, noon), ("in/bad", 1, 0, noon), ("in/b", 2, 1, noon)]
    )

    table.truncate()
    assert table.read().isEmpty() and drop_lineage(table).columns == ["name", "soil"]
    assert PLANTS_LOAD.run(folder, warehouse).rows_added == 2


def test_loads_only_specified_files(land, warehouse):
    report = PLANTS_LOAD.run(
        land({"in/a": "h\na,1", "in/ab": "h\nb,2"}), warehouse, files=["in/a"]
    )
    assert_rows_equal(report.table.read().select("name"), [("a",)])
    with pytest.raises(FileNotFoundError, match="in/typo"):
        PLANTS_LOAD.run(land({}), warehouse, files=["in/ab", "in/typo"])


def test_empty_folder_loads_nothing(land, warehouse):
    report = PLANTS_LOAD.run(land({}), warehouse)
    assert report.table.read().isEmpty() and read_load_history(report.table).isEmpty()


def test_failed_load_commits_nothing_and_can_be_retried(spark, land, warehouse):
    inbox = Inbox(spark)
    inbox.copy_from(land({"in/good": "h\na,1", "in/bad": "h\nx"}))
    with pytest.raises(LoadAbortedError, match="in/bad: record 1"):
        PLANTS_LOAD.run(inbox, warehouse, abort_on_error=True, purge=True)

    def convert_with_error(records_df):
        return PLANTS_LOAD.convert(records_df).withColumn(
            "name", raise_error("lost").cast("string")
        )

    with pytest.raises(Exception, match="lost"):
        replace(PLANTS_LOAD, convert=convert_with_error).run(
            inbox, warehouse, purge=True
        )
    assert PLANTS_LOAD.table(warehouse).version() == 1 and inbox.files().count() == 2

    assert PLANTS_LOAD.run(inbox, warehouse, purge=True).rows_added == 1
    assert_rows_equal(inbox.files().select("relative_path"), [("in/bad",)])


def test_retry_completes_purge_without_reloading(spark, land, warehouse, monkeypatch):
    inbox = Inbox(spark)
    inbox.copy_from(land({"in/good": "h\na,1", "in/bad": "h\nx"}))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(inbox, "purge", lambda files: 1 / 0)
        PLANTS_LOAD.run(inbox, warehouse, purge=True)
    assert inbox.files().count() == 2

    assert PLANTS_LOAD.run(inbox, warehouse, purge=True).table.read().count() == 1
    assert_rows_equal(inbox.files().select("relative_path"), [("in/bad",)])
    inbox.copy_from(land({"in/good": "h\nnew,2"}))
    PLANTS_LOAD.run(inbox, warehouse, purge=True)
    assert inbox.files().count() == 2


def test_purge_requires_inbox_source(land, warehouse):
    with pytest.raises(ValueError, match="Inbox"):
        PLANTS_LOAD.run(land({"in/a": "h\na,1"}), warehouse, purge=True)


def test_document_load_preserves_documents_and_json_nulls(land, warehouse):
    load = document_load("raw.documents", "", "body")
    table = load.run(land({"f": '[null, "text", {"k": null}]'}), warehouse).table
    stored_df = table.read().orderBy("record_number").select(to_json("body"))
    assert to_tuples(stored_df) == [("null",), ('"text"',), ('{"k":null}',)]


def test_compaction_preserves_rows_and_load_history(land, warehouse):
    for name in "abc":
        folder = land({f"in/{name}": f"h\n{name},1"})
        table = PLANTS_LOAD.run(folder, warehouse).table
    original_df = table.read()
    history_df = read_load_history(table)
    table.compact()
    assert (
        len(table.read().inputFiles())
        == len(read_load_history(table).inputFiles())
        == 1
    )
    assert_rows_equal(table.read(), original_df)
    assert_rows_equal(read_load_history(table), history_df)
    assert PLANTS_LOAD.run(folder, warehouse).rows_added == 0
