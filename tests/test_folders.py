import gzip
import json
import random
from dataclasses import replace
from urllib.request import urlopen

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_json

from lakeprep.sources import transfer
from lakeprep.sources.external import ExternalTable
from lakeprep.sources.folders import FileView, Folder, Inbox, every_record, readable
from lakeprep.sources.formats import Delimited, JsonArray, JsonLines, JsonObject
from tests.brute_force.delimited import split_records
from tests.brute_force.documents import INVALID, strict_json
from tests.helpers import (
    assert_rows_equal,
    create_df,
    get_executed_plan,
    to_tuples,
    utc,
)

EDGE_CASE_PATHS = [
    "_marker",
    ".hidden",
    "a b/c%20d+e",
    "a b/deep/er/[x]*.txt",
    "é/ü:#?.txt",
    "ab",
]
JSON_FRAGMENTS = [*"[]{},, 1", '"k":', '"k":[', '","', '"\\""', "1,2,", "[]"]


def values(folder, file_format, value_expr=None):
    records_df = readable(folder.records(replace(file_format, gzip=True)))
    return records_df.select(
        "relative_path", "record_number", "value" if value_expr is None else value_expr
    )


def is_read_without_shuffling_content(folder, file_format) -> bool:
    return "hashpartitioning(relative_path" not in get_executed_plan(
        folder.records(file_format)
    )


@pytest.mark.parametrize("entries_per_task", [1, 1000])
def test_listing_returns_all_files(land, entries_per_task):
    folder = land({name: name for name in EDGE_CASE_PATHS} | {"empty": ""})
    files_df = folder.files(entries_per_task=entries_per_task).drop("last_modified")
    assert_rows_equal(
        files_df,
        [(name, len(name.encode())) for name in EDGE_CASE_PATHS] + [("empty", 0)],
    )


def test_listing_filters_by_prefix(land):
    folder = land(dict.fromkeys(EDGE_CASE_PATHS, "x"))
    for prefix in ("a", "a b/", "a b/de", "nowhere/at/all"):
        expected = [(name,) for name in EDGE_CASE_PATHS if name.startswith(prefix)]
        assert_rows_equal(folder.files(prefix).select("relative_path"), expected)


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Folder(spark, str(tmp_path / "absent")).files()


def test_paths_with_special_characters_are_readable_and_have_valid_urls(land):
    folder = land({name: name for name in EDGE_CASE_PATHS})
    assert_rows_equal(
        values(folder, Delimited()), [(name, 1, [name]) for name in EDGE_CASE_PATHS]
    )
    for name, url in to_tuples(
        folder.files().select("relative_path", folder.url("relative_path"))
    ):
        with urlopen(url) as file:
            assert file.read().decode() == name


@pytest.mark.parametrize(
    ("file_format", "content", "expected"),
    [
        (Delimited(), 'a,"b\r\n\n,c\rd, \r', [["a", '"b'], [None, "c\rd", " \r"]]),
        (Delimited("|", "\n", 2), "h\n\na|b\r\n", [["a", "b\r"]]),
        (
            Delimited("=", "^", trim_spaces=True),
            " a = ^\r\n b^^ ^",
            [["a", None], ["\r\n b"], [None]],
        ),
        (
            Delimited(quote='"', header_records=1),
            '"h\n1",h\n"a,""b""","",,5" pot\r\n"x\r\ny"',
            [['a,"b"', "", None, '5" pot'], ["x\r\ny"]],
        ),
        (Delimited(quote="'", trim_spaces=True), " ' a ' , b ", [[" a ", "b"]]),
    ],
)
def test_parses_delimited_text(land, file_format, content, expected):
    rows = [("f", number, fields) for number, fields in enumerate(expected, 1)]
    assert_rows_equal(values(land({"f": content}), file_format), rows)


def test_rejects_identical_field_and_record_delimiters():
    with pytest.raises(ValueError, match="must be different"):
        Delimited(";", ";")


@pytest.mark.parametrize(
    "file_format",
    [
        Delimited("%", header_records=2, trim_spaces=True),
        Delimited("|", ";"),
        Delimited(",", header_records=1, quote='"'),
        Delimited("|", "\r", quote='"'),
        Delimited(",", ";", header_records=1, quote='"'),
    ],
)
def test_reading_delimited_text_in_blocks_preserves_records(
    land, many_tasks, file_format
):
    rng = random.Random(7)
    delimiter = file_format.field_delimiter
    fields = [
        "",
        " é ",
        "plain",
        "x" * 150,
        '"a,|b"',
        '""',
        '"two\r\nlines"',
        '"q""q"',
        'in"side',
    ]
    terminators = (
        [file_format.record_delimiter]
        if file_format.record_delimiter
        else ["\n", "\r\n"]
    )
    records = [
        delimiter.join(rng.choices(fields, k=rng.randrange(4))) for _ in range(200)
    ]
    content = (
        "".join(record + rng.choice(terminators) for record in ["h", "h", *records])
        + "last"
    )
    texts = {"plain": content, "packed.gz": content, "small": "h"}
    files = texts | {"packed.gz": gzip.compress(content.encode())}
    parse_options = (
        *(delimiter, file_format.record_delimiter, file_format.header_records),
        *(file_format.quote, file_format.trim_spaces),
    )
    expected = [
        (name, number, record)
        for name in files
        for number, record in enumerate(split_records(texts[name], *parse_options), 1)
    ]
    assert_rows_equal(values(land(files, block_bytes=64), file_format), expected)


def test_reading_json_in_blocks_preserves_records(land, many_tasks):
    sample_values = [
        None,
        'a,"]',
        "\\",
        [1, [2, {"k": "}"}]],
        {"a": [], "b": "é" * 99},
        7,
    ]
    documents = random.Random(8).choices(sample_values, k=300)
    json_lines = "\n \n".join(map(json.dumps, documents))
    content_by_format = {
        JsonArray(): json.dumps(documents, indent=1),
        JsonLines(): json_lines,
    }
    for file_format, content in content_by_format.items():
        files = {"plain": content, "packed.gz": gzip.compress(content.encode())}
        actual = to_tuples(
            values(land(files, block_bytes=100), file_format, to_json("value"))
        )
        expected = [
            (name, *numbered_doc)
            for name in files
            for numbered_doc in enumerate(documents, 1)
        ]
        assert_rows_equal(
            [(name, n, json.loads(text)) for name, n, text in actual], expected
        )


@pytest.mark.parametrize(("field", "is_sliced"), [("a,b", True), ("a\n" * 9, False)])
def test_quoted_text_avoids_shuffle_unless_split_falls_inside_quotes(
    land, field, is_sliced
):
    content = "".join(f'"{field}",{number}\n' for number in range(1, 60))
    folder = land({"f": content}, block_bytes=50)
    records_df = values(folder, Delimited(quote='"'))
    assert_rows_equal(
        records_df, [("f", number, [field, str(number)]) for number in range(1, 60)]
    )
    assert is_read_without_shuffling_content(folder, Delimited(quote='"')) == is_sliced


@pytest.mark.parametrize(("inner_key", "is_sliced"), [("other", True), ("id", False)])
def test_json_avoids_shuffle_unless_nested_objects_look_like_records(
    land, inner_key, is_sliced
):
    documents = [
        {"id": n, "in": [{inner_key: '},{"id"'}] * (n % 9)} for n in range(1, 60)
    ]
    folder = land({"f": json.dumps(documents)}, block_bytes=50)
    records_df = values(folder, JsonArray(), to_json("value"))
    actual = [(number, json.loads(text)) for _, number, text in to_tuples(records_df)]
    assert_rows_equal(actual, enumerate(documents, 1))
    assert is_read_without_shuffling_content(folder, JsonArray()) == is_sliced


@pytest.mark.parametrize("block_bytes", [8, 1 << 20])
def test_reports_error_for_every_malformed_json_file(land, block_bytes):
    # Synthetic, intentionally malformed test data.
    elements = ",".join("1" * 30)
    malformed_files = {
        "empty": "",
        "cut": f"[{elements}",
        "object": '{"a":1,"b":2,"c":3,"d":4,"e":5}',
        "two": f"[{elements}] [{elements}]",
        "leading comma": f"[,{elements}]",
        "double comma": f"[{elements},,{elements}]",
        "trailing comma": f"[{elements},]",
        "octal": f"[{elements},010]",
        "cut objects": "[" + '{"k":1},' * 9,
        "objects and a comma": "[" + '{"k":1},' * 9 + "]",
        "objects outside": "[" + '{"k":1},' * 9 + '{"k":1}]' + ',{"k":1}' * 9,
        "two arrays of objects": ("[" + '{"k":1},' * 9 + '{"k":1}]') * 2,
        "repeated key": '[{"a":1,"a":1}]',
        "bad bytes": b'["\xff"]',
        "cut.gz": gzip.compress(f"[{elements}]".encode())[:-3],
        "not packed.gz": "[1]",
    }
    records_df = land(
        malformed_files | {"none": "[]"}, block_bytes=block_bytes
    ).records(JsonArray(gzip=True))
    assert readable(records_df).isEmpty()
    errors = dict(to_tuples(records_df.groupBy("relative_path").agg(F.max("error"))))
    assert (
        errors.pop("none") is None
        and set(errors) == set(malformed_files)
        and all(errors.values())
    )
    for name, keyword in {
        "bad bytes": "UTF-8",
        "cut.gz": "gzip",
        "empty": "empty",
    }.items():
        assert keyword in errors[name]


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(JSON_FRAGMENTS)), st.data())
def test_splitting_json_array_preserves_validity_and_elements(fragments, data):
    for key, template in [(None, "[%s]"), (b"k", '{"a":[1,2],"k":[%s],"z":[3,4]}')]:
        text = (template % "".join(fragments)).encode()
        bytes_read = data.draw(st.integers(0, len(text)))
        if parts := transfer.cut_json_array(key, text[:bytes_read]):
            original, head, tail = map(
                strict_json, (text, parts[0], parts[1] + text[bytes_read:])
            )
            assert (original is INVALID) == (INVALID in (head, tail))
            if original is not INVALID:
                assert original == (
                    {**tail, "k": head["k"] + tail["k"]} if key else head + tail
                )


def test_gz_files_are_decompressed_only_when_gzip_is_enabled(land):
    folder = land({"packed.gz": gzip.compress(b"[1]"), "plain.gz": "[2]"})
    for decompress, name in {True: "packed.gz", False: "plain.gz"}.items():
        records_df = readable(folder.records(JsonArray(gzip=decompress)))
        assert_rows_equal(records_df.select("relative_path"), [(name,)])


def test_value_exceeding_parser_limit_fails_instead_of_being_skipped(land):
    records_df = land({"f": json.dumps(["x" * 21_000_000])}).records(JsonArray())
    assert_rows_equal(records_df.select("error"), [("too large to parse",)])
    for select_records in (readable, every_record):
        with pytest.raises(Exception, match="f.* too large"):
            select_records(records_df).select("record_number").collect()


def test_flat_folder_is_listed_in_bounded_batches(land, monkeypatch):
    folder = land({f"{number}": "" for number in range(25)})
    monkeypatch.setattr(transfer, "ENTRIES_PER_BATCH", 10)
    batches = transfer.walk(folder.uri, 1, [pa.record_batch({"relative_path": [""]})])
    assert [len(batch) for batch in batches] == [10, 10, 5]


def test_file_view_reflects_added_replaced_and_removed_files(spark, land):
    inbox = Inbox(spark)
    view = FileView(
        "fields", inbox, lambda folder: every_record(folder.records(Delimited()))
    )
    assert view.read().isEmpty()
    inbox.copy_from(land({"a": "1", "b": "2"}))
    snapshot_df = view.snapshot(["value"])
    inbox.copy_from(land({"b": "3,4", "c": "5"}))
    inbox.purge(inbox.files("a"))
    assert_rows_equal(view.read().select("value"), [(["3", "4"],), (["5"],)])
    assert spark.table("fields").count() == 2
    assert_rows_equal(snapshot_df, [(["1"],), (["2"],)])


def test_json_object_format_requires_top_level_object(land):
    files = {"a": '{"k": [1, 2, 3, 4, 5]}', "b": "[{}]", "c": "null", "d": '"{}"'}
    folder = land(files, block_bytes=8)
    assert_rows_equal(
        values(folder, JsonObject(), to_json("value")), [("a", 1, '{"k":[1,2,3,4,5]}')]
    )


def test_inbox_preserves_content_and_arrival_time(spark, land):
    inbox = Inbox(spark)
    arrival_time = utc("2024-03-01 10:00:00.250")
    schema = "relative_path string, content binary, last_modified timestamp"
    assert (
        inbox.upload(
            create_df(spark, [("a/b.gz", gzip.compress(b"x"), arrival_time)], schema)
        )
        == 1
    )
    assert inbox.copy_from(land({"c/d": "y", "other": "z"}), "c/") == 1
    assert_rows_equal(
        values(inbox, Delimited()), [("a/b.gz", 1, ["x"]), ("c/d", 1, ["y"])]
    )
    assert to_tuples(inbox.files("a/").select("last_modified")) == [(arrival_time,)]


def test_inbox_rejects_path_traversal(spark, tmp_path):
    (tmp_path / "precious").write_text("kept")
    inbox = Inbox(spark, str(tmp_path))
    traversal_df = create_df(
        spark, [("../../precious", b"")], "relative_path string, content binary"
    )
    for action in (inbox.upload, inbox.purge):
        with pytest.raises(Exception, match="not a plain relative path"):
            action(traversal_df)
    assert (tmp_path / "precious").read_text() == "kept"


def test_external_table_discovers_new_files(spark, tmp_path):
    location = tmp_path / "a b+c"
    location.mkdir()
    table = ExternalTable(
        spark, "numbers", str(location), "id bigint", {"twice": col("id") * 2}
    )
    assert table.read().isEmpty()
    spark.range(5, 7, numPartitions=1).write.parquet(str(location / "late +1"))
    relative_path = next(location.glob("*/*.parquet")).relative_to(location).as_posix()
    assert_rows_equal(
        table.read(), [(relative_path, 1, 5, 10), (relative_path, 2, 6, 12)]
    )
    documents_df = table.read_documents().select(to_json("value"))
    assert_rows_equal(
        documents_df, [('{"id":5,"twice":10}',), ('{"id":6,"twice":12}',)]
    )
