"""Test archive extraction and auditing. The corrupt files are synthetic."""

import io
import random
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from patronlake.plans import raw_input
from patronlake.reports.raw_input import audit_archives
from patronlake.sources import archive_steps, zip_cipher, zip_files
from patronlake.sources.archive_steps import ArchiveSteps
from patronlake.sources.archives import inspect_files, derive_password, unpack_lines
from patronlake.sources.tables import get_table_path
from tests import brute_force
from tests.builders import (
    LANDED_SCHEMA,
    PASSWORD,
    SAMPLE_PASSWORD,
    START,
    flip_byte,
    create_df,
    make_archive_rows,
    make_zip,
)
from tests.comparing import assert_same_rows, collect_rows

MEMBERS = {
    "folder/": "",
    "folder/é.json": "one\r\n\n two\rstill two \r\r\nno ending\r",
    "empty.json": "",
    "ended.json": "last\n",
}
EXPECTED_LINES = [
    ("folder/é.json", 1, "one"),
    ("folder/é.json", 2, ""),
    ("folder/é.json", 3, " two\rstill two \r"),
    ("folder/é.json", 4, "no ending\r"),
    ("ended.json", 1, "last"),
]
UNCOMPRESSED_ZIP = make_zip({"a": "first\n", "b": "second\n"}, None, zipfile.ZIP_STORED)
INVALID_ARCHIVES = {
    "empty": (b"", "not_zip"),
    "loose text": (b'{"orders": 1}\n', "not_zip"),
    "cut off": (make_zip(MEMBERS)[:-1], "not_zip"),
    "other password": (make_zip(MEMBERS, "another made-up one"), "unreadable"),
    "other password, empty member": (
        make_zip({"a": ""}, "x", zipfile.ZIP_STORED),
        "unreadable",
    ),
    "second member damaged": (
        flip_byte(UNCOMPRESSED_ZIP, UNCOMPRESSED_ZIP.index(b"second")),
        "unreadable",
    ),
    "directory damaged": (
        flip_byte(UNCOMPRESSED_ZIP, UNCOMPRESSED_ZIP.index(b"PK\x01\x02")),
        "unreadable",
    ),
}


def extract_status_and_lines(blocks):
    """Return the status and lines from the blocks that a task emits for one archive."""
    blocks = list(blocks)
    return max((block["status"] for block in blocks), default="ok"), [
        (block["member_name"], line_no, line)
        for block in blocks
        for line_no, line in enumerate(
            block.get("lines", ()), block.get("first_line_no", 0)
        )
    ]


def read(content):
    """Return an archive's status and lines, using the same steps as the Spark tasks."""
    steps = ArchiveSteps(PASSWORD)
    return extract_status_and_lines(
        steps.inflate_whole(steps.decrypt(steps.open([{"file_bytes": content}])))
    )


def create_archives_df(spark, *contents):
    return create_df(
        spark,
        make_archive_rows(*contents),
        "archive_id bigint, file_size int, file_bytes binary",
    )


@pytest.mark.parametrize("streamed", [False, True])
@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
@pytest.mark.parametrize("password", [None, PASSWORD])
def test_extracts_lines_unchanged(password, method, streamed):
    content = make_zip(MEMBERS, password, method, streamed)
    assert read(content) == ("ok", EXPECTED_LINES)
    assert list(brute_force.archive_lines(content, PASSWORD)) == EXPECTED_LINES


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA, zipfile.ZIP_DEFLATED]
)
def test_reads_other_compression_methods_and_zip64_headers(method):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", method) as archive:
        with archive.open("a", "w", force_zip64=True) as member:
            member.write(b"text\n")
    assert read(b"a self-extracting stub" + content.getvalue()) == (
        "ok",
        [("a", 1, "text")],
    )


@pytest.mark.parametrize("case", INVALID_ARCHIVES)
def test_invalid_archive_returns_error_status(case):
    content, status = INVALID_ARCHIVES[case]
    assert read(content) == (status, [])


def test_single_byte_corruption_never_raises_or_alters_text():
    content = make_zip({"a.json": "some text\n" * 3})
    for offset in range(len(content)):
        _, lines = read(flip_byte(content, offset))
        assert {text for _, _, text in lines} <= {"some text"}


@pytest.mark.parametrize("count", [3, 32, 300])
def test_batch_decryption_handles_uneven_member_sizes(count):
    rng = random.Random(3)
    sizes = [
        0,
        122,
        123,
        *(int(rng.paretovariate(1.5) * 200) - 200 for _ in range(count - 3)),
    ]
    texts = {str(index): rng.randbytes(size).hex() for index, size in enumerate(sizes)}
    content = make_zip(texts, method=zipfile.ZIP_STORED)
    assert read(content) == (
        "ok",
        [(name, 1, text) for name, text in texts.items() if text],
    )


def test_wrong_password_is_rejected_after_decrypting_only_header(monkeypatch):
    content = make_zip({"a": "x" * 9999}, "another made-up one", zipfile.ZIP_STORED)
    decrypted_sizes, decrypt = [], zip_cipher._decrypt
    monkeypatch.setattr(
        zip_cipher,
        "_decrypt",
        lambda *args: decrypted_sizes.append(len(args[0])) or decrypt(*args),
    )
    assert read(content) == ("unreadable", []) and max(decrypted_sizes) == 12


def test_each_member_is_decompressed_once(monkeypatch):
    member_names = []
    text_blocks = zip_files.text_blocks

    def text_blocks_spy(member, *args):
        member_names.append(member["name"])
        return text_blocks(member, *args)

    monkeypatch.setattr(zip_files, "text_blocks", text_blocks_spy)
    assert (
        read(make_zip(MEMBERS)) == ("ok", EXPECTED_LINES)
        and member_names == list(MEMBERS)[1:]
    )


def test_extraction_is_atomic_when_text_exceeds_buffer_limit(monkeypatch):
    monkeypatch.setattr(archive_steps, "HELD_BYTES", 1)
    assert read(make_zip(MEMBERS)) == ("ok", EXPECTED_LINES)
    assert read(INVALID_ARCHIVES["second member damaged"][0]) == ("unreadable", [])


def test_oversized_member_is_streamed_from_file(monkeypatch, tmp_path):
    monkeypatch.setattr(archive_steps, "HELD_BYTES", 1)
    (tmp_path / "a.zip").write_bytes(make_zip(MEMBERS))
    steps = ArchiveSteps(PASSWORD)
    members = steps.take_apart([{"file_path": f"file://{tmp_path}/a.zip"}])
    parts = list(steps.decrypt(steps.fetch(members)))
    assert [part["members"][0]["packed"] for part in parts] == [None] * 3
    assert extract_status_and_lines(steps.inflate(parts)) == ("ok", EXPECTED_LINES)


def test_line_exceeding_max_length_marks_archive_unreadable(monkeypatch):
    monkeypatch.setattr(zip_files, "MAX_LINE_BYTES", 1000)
    assert read(make_zip({"a": "fine\n" + "x" * 600_000})) == ("unreadable", [])


def test_invalid_archives_emit_one_row_each_without_failing_job(spark):
    archives_df = create_archives_df(
        spark, make_zip(MEMBERS), *(content for content, _ in INVALID_ARCHIVES.values())
    )
    rejected_rows = [
        (i, status, None, None, None)
        for i, (_, status) in enumerate(INVALID_ARCHIVES.values(), 2)
    ]
    expected = [(1, "ok", *line) for line in EXPECTED_LINES] + rejected_rows
    assert_same_rows(collect_rows(unpack_lines(archives_df, PASSWORD)), expected)


@pytest.mark.parametrize("operator", [unpack_lines, inspect_files])
@pytest.mark.parametrize(
    "large",
    [
        make_zip(MEMBERS),
        make_zip({}) + bytes(500),
        *(content for content, _ in INVALID_ARCHIVES.values()),
    ],
    ids=["readable", "no members", *INVALID_ARCHIVES],
)
def test_oversized_archive_handling_matches_default_output(spark, operator, large):
    archives_df = create_archives_df(spark, large, make_zip({"a": "small"}), large)
    archives_df = archives_df.withColumn(
        "file_size", expr("if(archive_id = 2, 1, 1000)")
    )
    distributed_df = operator(archives_df, PASSWORD, min_oversized_bytes=0)
    assert_same_rows(
        collect_rows(distributed_df), collect_rows(operator(archives_df, PASSWORD))
    )


def test_large_member_lines_are_distributed_across_partitions(spark):
    text = "".join(f"{line_no:01000d}\n" for line_no in range(1, 20_001))
    lines_df = unpack_lines(
        create_archives_df(spark, make_zip({"big": text})),
        PASSWORD,
        min_oversized_bytes=0,
    )
    correctly_numbered_df = lines_df.filter("bigint(line_text) = line_no")
    assert correctly_numbered_df.distinct().count() == 20_000
    partition_counts = (
        correctly_numbered_df.groupBy(spark_partition_id()).count().collect()
    )
    assert max(row["count"] for row in partition_counts) < 15_000


def test_audit_identifies_earliest_copy(spark):
    archives = make_archive_rows(
        make_zip(MEMBERS), make_zip({}), b"", make_zip(MEMBERS), make_zip(MEMBERS)
    )
    archives[3]["received_at"] = archives[4]["received_at"] = START.replace(year=2020)
    size = sum(len(text.encode()) for text in MEMBERS.values())
    assert sorted(
        collect_rows(
            audit_archives(create_df(spark, archives, LANDED_SCHEMA), PASSWORD)
        )
    ) == [
        (1, "ok", 3, size, 4),
        (2, "ok", 0, 0, 2),
        (3, "not_zip", None, None, 3),
        (4, "ok", 3, size, 4),
        (5, "ok", 3, size, 4),
    ]


def test_sample_archives_match_standard_library(spark, sample_dir):
    archives = pq.read_table(get_table_path(sample_dir, "export_archives")).to_pylist()
    expected_lines = []
    expected_audit = []
    first_id_by_content = {}
    for archive in sorted(
        archives, key=lambda archive: (archive["received_at"], archive["archive_id"])
    ):
        archive_id, content = archive["archive_id"], archive["file_bytes"]
        status, texts = brute_force.unzip(content, SAMPLE_PASSWORD)
        sizes = [len(text.encode()) for text in texts.values()]
        member_stats = (len(sizes), sum(sizes)) if status == "ok" else (None, None)
        expected_audit.append(
            (
                archive_id,
                status,
                *member_stats,
                first_id_by_content.setdefault(content, archive_id),
            )
        )
        expected_lines += [
            (archive_id, *line)
            for line in brute_force.archive_lines(content, SAMPLE_PASSWORD)
        ]
    assert_same_rows(
        collect_rows(raw_input.archive_expand(spark, sample_dir)), expected_lines
    )
    assert_same_rows(
        collect_rows(raw_input.archive_audit(spark, sample_dir)), expected_audit
    )


def test_derive_password_returns_sha256_hex_digest():
    assert derive_password("abc").startswith("ba7816bf8f01cfea")
