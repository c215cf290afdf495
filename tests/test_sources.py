"""Tests for raw file readers, exports and committed tables. The malformed input lines are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from backshelf.scratch import literal_table
from backshelf.sources.committed import (
    MAX_PENDING_CHANGES,
    AppendTable,
    BucketedLog,
    KeyedTable,
)
from backshelf.sources.metadata_json import (
    infer_top_level_schema,
    read_products,
    read_records,
)
from backshelf.sources.outputs import LOSSLESS_OPTIONS, REPLACED_FOLDER, OutputFolder
from backshelf.sources.ratings_csv import (
    MalformedInputError,
    read_item_means,
    read_ratings,
)
from backshelf.sources.tables import MAX_LITERAL_STOP_WORDS, stop_list
from tests.support import assert_same_rows


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def text_file(tmp_path):
    def write_lines(*lines):
        path = tmp_path / "input.txt"
        path.write_bytes("".join(f"{line}\r\n" for line in lines).encode())
        return str(path)

    return write_lines


@pytest.mark.parametrize(
    ("reader", "expected"),
    [
        (read_ratings, [(None, "007", 4.0, None), ('"u"', "007", -1.0, 12)]),
        (read_item_means, [("007", 2, 1.5)]),
    ],
)
def test_every_ratings_line_is_parsed_or_quarantined(
    spark, text_file, output, reader, expected
):
    path = text_file(
        ",007, 4.0 ,today", '"u",007,-1,12,extra', "", "", "u,,5,1", "u,i,NaN,1"
    )
    assert_same_rows(reader(spark, path, output), expected)
    assert_same_rows(
        spark.read.parquet(output.path_of("rejected_ratings")),
        [
            ("", "short"),
            ("", "short"),
            ("u,,5,1", "no_item"),
            ("u,i,NaN,1", "bad_rating"),
        ],
    )


@pytest.mark.parametrize("reader", [read_ratings, read_item_means])
def test_strict_mode_fails_on_any_rejected_line(spark, text_file, reader):
    assert reader(spark, text_file("u,i,5,1"), strict=True).count() == 1
    with pytest.raises(MalformedInputError, match="bad_rating"):
        reader(spark, text_file("u,i,5,1", "u,i,five,1"), strict=True)


def test_read_records_handles_mixed_quoting_and_field_types(spark, text_file):
    path = text_file(
        "{'description': 'it\\'s \\u00e9', 'asin': '007', 'categories': ['Games', 'PC']}",
        '{"asin": 7, "categories": [[], null, ["A", null]], "description": [1,2]}',
        '{"asin": "first", "asin": "last", "categories": "Games"}',
        '{"asin": "cut',
        '{"asin": "one"} {"asin": "two"}',
        '{"asin": "x", "price": NaN}',
    )
    expected = [
        ("007", [["Games", "PC"]], "it's é"),
        ("7", [[], None, ["A", None]], "[1,2]"),
        ("last", None, None),
    ]
    assert_same_rows(read_records(spark, path), expected)


def test_invalid_json_token_at_any_depth_rejects_only_its_line(
    spark, text_file, output
):
    corrupt_lines = [
        "{'asin': 'Y', 'categories': [['a', None]], 'description': 'd'}",
        '{"asin": "Y", "categories": [None]}',
        '{"asin": "Y", "categories": [["a", oops]]}',
        '{"asin": "Y", "description": [None]}',
        '{"asin": "Y", "description": None}',
        '{"asin": [[None]]}',
        '{"asin": "Y", "related": {"also": [{"bought": True}]}}',
    ]
    path = text_file(
        *corrupt_lines,
        "{'asin': 'Y', 'categories': [['a', null]], 'description': 'None'}",
    )
    assert_same_rows(
        read_products(spark, path, output), [("Y", [["a", None]], "None", 1)]
    )
    rejected_df = spark.read.parquet(output.path_of("rejected_metadata"))
    assert_same_rows(rejected_df, [(line, "corrupt", None) for line in corrupt_lines])


def test_non_string_labels_are_preserved_as_json_text(spark, text_file):
    path = text_file(
        '{"asin": "nested", "categories": [[2.0, true, {"b":1,"a":2}]], "description": 2.0}',
        '{"asin": "flat", "categories": [2.0, "[x]"]}',
        '{"asin": "text", "categories": "[[2.0]]"}',
    )
    expected = [
        ("nested", [["2.0", "true", '{"b":1,"a":2}']], "2.0"),
        ("flat", [["2.0", "[x]"]], None),
    ]
    assert_same_rows(read_records(spark, path), [*expected, ("text", None, None)])


def test_product_load_quarantines_conflicts_and_is_idempotent(spark, text_file, output):
    duplicates = ['{"asin": "A", "price": 1}', "{'description': null, 'asin': 'A'}"]
    conflicts = ["{'asin': 'B', 'title': 'T1', 'price': 3, 'description': 'x'}"] * 2 + [
        '{"asin":"B"}'
    ]
    path = text_file(*duplicates, *conflicts, "{}", "")
    for _ in range(2):
        assert_same_rows(
            output.write("products", read_products(spark, path, output)),
            [("A", None, None, 2)],
        )
        assert_same_rows(
            spark.read.parquet(output.path_of("rejected_metadata")),
            [
                *((line, "conflict", "B") for line in conflicts),
                ("{}", "no_item", None),
                ("", "corrupt", None),
            ],
        )


def test_schema_inference_reports_common_type_per_field(spark):
    lines = [
        '{"n": 1, "m": 1, "z": null}',
        "{'n': -2.5e3, 'm': '1', 'N': [], 'o': {'k': 1, 'k': 2}}",
        "{}",
        "{",
    ]
    lines += ['{"b": 1, "b": true}', '{"long": "' + '[\\"' * 50_000 + '"}']
    assert_same_rows(
        infer_top_level_schema(
            literal_table(spark, [[line] for line in lines], "line string")
        ),
        [
            ("n", "number", 2, 0.4),
            ("m", "string", 2, 0.4),
            ("z", "string", 0, 0.0),
            ("N", "array", 1, 0.2),
            ("o", "object", 1, 0.2),
            ("b", "boolean", 1, 0.2),
            ("long", "string", 1, 0.2),
        ],
    )


def test_stop_list_is_collected_only_when_small(spark):
    assert stop_list(spark.range(9).selectExpr("if(id < 5, 'a', 'the')")) == [
        "a",
        "the",
    ]
    n_words = MAX_LITERAL_STOP_WORDS + 1
    assert (
        stop_list(spark.range(2 * n_words).selectExpr("string(id DIV 2)")).count()
        == n_words
    )


@pytest.mark.parametrize("file_format", LOSSLESS_OPTIONS)
def test_export_round_trips_and_replaces_previous_export(spark, output, file_format):
    schema = "id string, mean double, part string"
    output.export(
        "table",
        literal_table(spark, [("old", 1.0, "gone")], schema),
        file_format,
        "part",
    )
    ids = [
        "",
        None,
        " 007 ",
        'a"b',
        "a,b",
        "back\\",
        "two\nlines",
        "#first",
        "null",
        "🎮",
    ]
    rows = [(item_id, mean, "kept") for item_id in ids for mean in (None, 1 / 3)]
    assert_same_rows(
        output.export("table", literal_table(spark, rows, schema), file_format, "part"),
        rows,
        0,
    )
    assert len(list(Path(output.path, REPLACED_FOLDER).glob("table/*/part=gone"))) == 1


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    with pytest.raises(PySparkException):
        table.append(
            spark.range(8).selectExpr("if(id = 7, raise_error('lost'), id) AS id"),
            "first",
        )
    assert table.read().count() == 0
    for label in ("first", "first", "second"):
        table.append(spark.range(8), label)
    assert (table.labels(), table.read().count(), table.read("second").count()) == (
        ["first", "second"],
        16,
        8,
    )


def test_keyed_table_preserves_merges_across_compaction(spark, tmp_path):
    schema = "key int, value int"
    table, expected = KeyedTable(spark, str(tmp_path), schema, ["key"]), {
        0: -1,
        100: -1,
    }
    table.replace(literal_table(spark, list(expected.items()), schema), "start")
    initial_snapshot_df = table.read()
    for step in range(MAX_PENDING_CHANGES + 3):
        changes = {step % 4: step, (step + 2) % 4: None}
        table.merge(
            literal_table(spark, list(changes.items()), schema),
            f"step-{step}",
            "value IS NULL",
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert dict(table.read().collect()) == expected
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 3
    assert dict(initial_snapshot_df.collect()) == {0: -1, 100: -1}


def count_scanned_files(df) -> int:
    """Execute the query and count the files Spark scans. ``inputFiles`` would also include pruned partitions."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numFiles").value() for i in range(scans.size())
    )


def test_bucketed_log_uses_partition_pruning(spark, tmp_path):
    log = BucketedLog(spark, str(tmp_path), "key bigint", "key", n_buckets=8)
    keys_df = spark.range(0, 200, 1, 1).toDF("key")
    assert log.read_buckets_of(keys_df).isEmpty()
    log.append(keys_df.limit(0), "empty")
    log.append(keys_df, "full")
    bucket_df = log.read_buckets_of(keys_df.filter("key = 3"))
    assert (len(bucket_df.inputFiles()), count_scanned_files(bucket_df)) == (8, 1)
    assert_same_rows(log.read_buckets_of(keys_df), keys_df)
    assert log.read_buckets_of(keys_df.limit(0)).isEmpty()


def test_bucketed_log_rejects_overlapping_runs(spark, tmp_path):
    (tmp_path / "_commits").mkdir()
    (tmp_path / "_commits" / "000000000.run.batch-0.attempt").touch()
    with pytest.raises(ValueError, match="overlapping runs"):
        BucketedLog(spark, str(tmp_path), "key bigint", "key", n_buckets=8)


def test_bucketed_log_compaction_limits_scanned_files(spark, tmp_path):
    log = BucketedLog(spark, str(tmp_path), "key bigint, batch int", "key", n_buckets=8)
    lookup_key_df = spark.range(3, 4).toDF("key")
    file_counts = []
    for batch_id in range(30):
        log.append(
            spark.range(0, 40, 1, 1).selectExpr("id AS key", f"{batch_id} AS batch"),
            f"batch-{batch_id}",
        )
        file_counts.append(count_scanned_files(log.read_buckets_of(lookup_key_df)))
    log.append(spark.range(40).selectExpr("id AS key", "0 AS batch"), "batch-0")
    assert max(file_counts) <= 6 and file_counts[15] == 1
    bucket_df = log.read_buckets_of(lookup_key_df)
    assert_same_rows(
        bucket_df.filter("key = 3"), [(3, batch_id) for batch_id in range(30)]
    )
    assert bucket_df.count() < 40 * 30 / 3
