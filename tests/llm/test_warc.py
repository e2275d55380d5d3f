"""Round-trip tests for pages in seekable WARC bundles. Any corruption is injected deliberately."""

import base64
import hashlib
import io
import random

import pytest
import zstandard
from pyspark.errors import AnalysisException

from auditlake.llm import plans, warc
from auditlake.llm.seekable import CorruptBundleError, SeekableReader, SeekableWriter
from auditlake.llm.warc_records import Page, format_record, parse_records
from tests.llm.support import sort_rows, generate_text, collect_tuples
from tests.support import T0, records

SMALL_BUNDLING = warc.BundleConfig(frame_bytes=2000, bundle_bytes=4000)

PAGES = [
    *(
        (n, f"https://example.org/{n}", f"<p>{generate_text(n % 50)}</p>")
        for n in range(10, 90)
    ),
    (1, None, None),
    (2, "", ""),
    (3, "https://example.org/é x\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\x00🔒"),
    (4, "https://example.org/twice", "twice"),
    (4, "https://example.org/twice", "twice"),
    (5, "https://example.org/again", "twice"),
    (5, "https://example.org/again", "other"),
    (None, "https://example.org/unnamed", "twice"),
    (6, "https://example.org/long", random.Random(0).randbytes(1_500_000).hex()),
]


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(
        2
    )
    return df.selectExpr("*", "1 AS digest", "2 AS payload", "3 AS original")


def reference_records(rows, min_revisit_bytes):
    payloads = [(html or "").encode() for _, _, html in rows]
    for (page_id, _, _), payload in zip(rows, payloads):
        matching_ids = {
            row[0] for row, other in zip(rows, payloads) if other == payload
        } - {None}
        is_revisit = (
            page_id is not None
            and len(payload) >= min_revisit_bytes
            and page_id > min(matching_ids)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("revisit", min(matching_ids)) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), digest, *type_and_reference


def collect_record_metadata(df):
    return collect_tuples(df, *df.columns[:5])


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("warc") / "an archive"


@pytest.fixture(scope="module")
def archive(spark, folder):
    return warc.write_archive(
        pages(spark, PAGES), str(folder), T0, bundling=SMALL_BUNDLING
    )


def test_round_trip_preserves_all_pages(archive):
    assert collect_record_metadata(archive.records()) == sort_rows(
        reference_records(PAGES, 0)
    )
    expected = sort_rows((page_id, html or "") for page_id, _, html in PAGES)
    assert collect_tuples(archive.pages(), "page_id", "html") == expected


def test_fetches_records_by_id(archive):
    index_entries = archive.index().filter("page_id IN (3, 33, 88)")
    assert collect_tuples(
        archive.fetch(index_entries), "page_id", "url", "refers_to"
    ) == [
        (3, "https://example.org/%C3%A9%20x%0D%0AWARC-Type:%20forged", None),
        (33, "https://example.org/33", None),
        (88, "https://example.org/88", 38),
    ]


def test_bundles_are_valid_zstandard_and_match_index_offsets(archive, folder):
    index = records(archive.index().orderBy("frame", "offset"))
    record_ids = {entry["record_id"] for entry in index}
    assert len({entry["bundle"] for entry in index}) > 2 and index[-1]["frame"] > 1
    for path in (folder / "bundles").iterdir():
        data, indexed_bytes = path.read_bytes(), b""
        reader = SeekableReader(io.BytesIO(data))
        for entry in (entry for entry in index if entry["bundle"] == path.name):
            record = reader.frame(entry["frame"])[entry["offset"] :][: entry["length"]]
            header, _, block = record.partition(b"\r\n\r\n")
            fields = dict(
                line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
            )
            assert fields["WARC-Record-ID"] == f"<{entry['record_id']}>"
            assert int(fields["Content-Length"]) == len(block) - 4
            assert (
                fields["WARC-Type"] == "response"
                or fields["WARC-Refers-To"][1:-1] in record_ids
            )
            indexed_bytes += record
        stream = zstandard.ZstdDecompressor().stream_reader(
            data, read_across_frames=True
        )
        assert stream.read() == indexed_bytes


def test_skips_dedup_of_small_payloads_and_ignores_orphaned_bundles(spark, tmp_path):
    archive = warc.write_archive(
        pages(spark, PAGES), str(tmp_path), T0, min_revisit_bytes=6
    )
    (tmp_path / "bundles" / "lost.warc.zst").write_bytes(b"cut off")
    assert collect_record_metadata(archive.records()) == sort_rows(
        reference_records(PAGES, 6)
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        warc.write_archive(pages(spark, PAGES), str(tmp_path), T0)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert warc.write_archive(pages(spark, []), str(tmp_path), T0).pages().count() == 0


def test_detects_corruption():
    buffer, (_, record) = io.BytesIO(), format_record(
        Page(1, None, b"payload", None, None), "today"
    )
    writer = SeekableWriter(buffer, level=3)
    writer.add_frame(record)
    writer.finish()
    data = buffer.getvalue()
    for corrupted in (
        b"",
        data[:-1],
        data[1:],
        data[:40] + bytes([data[40] ^ 1]) + data[41:],
    ):
        with pytest.raises(CorruptBundleError):
            SeekableReader(io.BytesIO(corrupted)).frame(0)
    with pytest.raises(CorruptBundleError):
        list(parse_records(record.replace(b"\npayload", b"\nPAYLOAD")))


def test_plan_returns_metadata_for_every_page(spark, sample_dir):
    expected = reference_records(
        collect_tuples(plans.read_table(spark, sample_dir, "pages")), 0
    )
    assert collect_record_metadata(
        plans.archived_pages(spark, sample_dir)
    ) == sort_rows(expected)
