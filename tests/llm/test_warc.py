"""Tests for WARC archive round trips, deterministic output, file rollover and commits."""

import gzip
import hashlib
import re

import pytest

from playfactor.llm import queries
from playfactor.llm.warc import (
    ArchiveSettings,
    read_archive,
    with_responses,
    write_archive,
)
from playfactor.runtime import create_small_df
from tests.helpers import TIGHT_LIMITS, assert_same_rows, session_conf
from tests.llm.plain import EDGE_CASE_TEXTS, generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"


def read_archive_bytes(archive_dir):
    return {
        file.name: file.read_bytes() for file in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_large_duplicate_payloads_reference_highest_page_id(
    spark, sample_rows, tmp_path
):
    pages = sample_rows("pages", "page_id", "url", "html")
    payloads = ["é" * 500] * 3 + ["x" * 999] * 2 + [None, "", pages[0][2]]
    pages += [(-i, "http://copy/", html) for i, html in enumerate(payloads, 1)]
    create_small_df(spark, pages, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        max_id = max(
            other_id for other_id, _, other_html in pages if other_html == html
        )
        record_info = (
            ("revisit", max_id)
            if len(payload) >= 1000 and max_id != page_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_info)
        )
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_edge_case_pages_round_trip(spark, with_clashes, tmp_path):
    # The last body is crafted to look like a WARC record boundary.
    bodies = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 300_000),
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ]
    pages = [
        (page_id, f"http://a/{page_id}", html) for page_id, html in enumerate(bodies)
    ]
    pages += [
        (None, None, generate_text(1, 300)),
        (None, "http://b/", generate_text(1, 300)),
        (0, None, "same id"),
    ]
    pages_df = with_clashes(
        create_small_df(
            spark, [*pages, *pages, (99, "x://é\r\nA: b", "")], PAGES_SCHEMA
        )
    )
    write_archive(pages_df, str(tmp_path / "with space"))
    records_df = with_responses(
        read_archive(spark, str(tmp_path / "with space")), "payload"
    )
    expected = [(i, url, html or "") for i, url, html in pages] + [
        (99, "x://%C3%A9%0D%0AA:%20b", "")
    ]
    assert_same_rows(
        records_df.selectExpr("page_id", "url", "string(response.payload)"), expected
    )


def test_files_are_sorted_rolled_over_and_independent_of_partitioning(spark, tmp_path):
    pages = [
        (n, f"http://{n % 3 and n * 37 % 101}/", generate_text(n % 150, 200))
        for n in range(200)
    ]
    settings = ArchiveSettings(file_bytes=20_000)
    manifest = write_archive(
        create_small_df(spark, pages, PAGES_SCHEMA), str(tmp_path / "a"), settings
    ).collect()
    with session_conf(spark, TIGHT_LIMITS):
        write_archive(
            create_small_df(spark, pages[::-1], PAGES_SCHEMA).repartition(5),
            str(tmp_path / "b"),
            settings,
        )
    files = read_archive_bytes(tmp_path / "a")
    assert files == read_archive_bytes(tmp_path / "b") and len(files) > 5
    assert all(18_000 < len(data) < 22_000 for data in [*files.values()][:-1])
    entries = [(row.file, row.n_bytes, row.sha256) for row in manifest]
    assert entries == [
        (name, len(d), hashlib.sha256(d).hexdigest()) for name, d in files.items()
    ]
    text = gzip.decompress(b"".join(files.values())).decode()
    assert re.findall(r"\nWARC-Target-URI: (\S+)", text) == sorted(
        url for _, url, _ in pages
    )
    record_ids = re.findall(r"WARC-Record-ID: (\S+)", text)
    assert (
        len(set(record_ids))
        == len(record_ids)
        == sum(row.n_pages + 1 for row in manifest)
    )
    assert text.count("WARC-Type: revisit") == 50 and not [
        *(tmp_path / "a/_pending").iterdir()
    ]


def test_reads_only_committed_and_intact_files(spark, tmp_path):
    pages_df = create_small_df(spark, [(1, "http://a/", "text")], PAGES_SCHEMA)
    archive_dir = str(tmp_path)
    # Simulate partial files left by an interrupted run.
    for name in ("pages-00000000.warc.gz", "pages-00000007.warc.gz"):
        (tmp_path / name).write_bytes(b"cut off")
    with pytest.raises(FileNotFoundError):
        read_archive(spark, archive_dir)
    write_archive(pages_df, archive_dir)
    assert [row.payload for row in read_archive(spark, archive_dir).collect()] == [
        b"text"
    ]
    with pytest.raises(FileExistsError):
        write_archive(pages_df, archive_dir)
    (tmp_path / "pages-00000000.warc.gz").write_bytes(b"")
    with pytest.raises(Exception, match="differs from the manifest"):
        read_archive(spark, archive_dir).collect()


def test_empty_table(spark, tmp_path):
    assert (
        write_archive(create_small_df(spark, [], PAGES_SCHEMA), str(tmp_path)).collect()
        == []
    )
    assert read_archive(spark, str(tmp_path)).collect() == []
