"""Archives: exact round trips, revisits and damaged files."""

import base64
import hashlib
import random

import pytest
import zstandard
from pyspark.errors import PythonException

from ridewell.llm.archives import frames_of, read_archives, write_archives


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, first_id string")


def sample_rows():
    rows = [(i, f"http://a.example/{i}\r\nX: é", f"<html><p>Page {i % 70} of the site</p>" * (i % 9), None) for i in range(900)]
    return rows + [(1000, None, None, None), (1001, "x", "", None), (1002, "x", "a\x00b\r\n\r\nWARC/1.1 🙂", "z"), (1003, "x", "long " * 200_000, None)]


@pytest.mark.parametrize("revisit_from", [0, 100])
def test_round_trip(spark, tmp_path, revisit_from):
    rows = sample_rows()
    write_archives(pages(spark, rows), f"{tmp_path}/warc", revisit_from)
    last = {}
    for i, _, html, _ in rows:
        last[html or ""] = i
    got = {r.page_id: r for r in read_archives(spark, f"{tmp_path}/warc").collect()}
    assert len(got) == len(rows)
    for i, _, html, _ in rows:
        data = (html or "").encode()
        refers = last[html or ""] if len(data) >= revisit_from and last[html or ""] != i else None
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i].payload_bytes, got[i].refers_to) == (len(data), refers)
        assert got[i].record_type == ("response" if refers is None else "revisit")
        assert got[i].payload == (data if refers is None else None)


def test_archive_is_plain_zstandard_with_leading_dictionary(spark, tmp_path):
    write_archives(pages(spark, sample_rows()).coalesce(1), f"{tmp_path}/warc")
    archives = [p.read_bytes() for p in tmp_path.glob("warc/part-*")]
    assert all(a.startswith(b"\x5d\x2a\x4d\x18") for a in archives if len(a) > 100_000)
    assert sum(len(list(frames_of(a))) for a in archives) == len(sample_rows())


def test_archives_keep_to_their_size(spark, tmp_path):
    rows = [(i, "u", hashlib.sha256(str(i).encode()).hexdigest() * 20, None) for i in range(600)] + [(600, "u", random.Random(1).randbytes(90_000).hex(), None)]
    write_archives(pages(spark, rows).coalesce(1), f"{tmp_path}/warc", archive_bytes=40_000)
    sizes = sorted(p.stat().st_size for p in tmp_path.glob("warc/part-*"))
    assert len(sizes) > 2 and sizes[-2] <= 40_000 < sizes[-1]
    assert {r.page_id: r.payload.decode() for r in read_archives(spark, f"{tmp_path}/warc").collect()} == {r[0]: r[2] for r in rows}


def test_damage_is_reported(spark, tmp_path):
    with pytest.raises(ValueError):
        list(frames_of(b"\x5d\x2a\x4d\x18\xff\x00\x00\x00abc"))
    with pytest.raises(ValueError):
        list(frames_of(zstandard.ZstdCompressor().compress(b"cut off" * 99)[:-5]))
    bad = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n"
    (tmp_path / "one.warc.zst").write_bytes(zstandard.ZstdCompressor().compress(bad))
    with pytest.raises(PythonException, match="one.warc.zst is no valid archive"):
        read_archives(spark, str(tmp_path)).collect()


def test_odd_rows_and_empty_table(spark, tmp_path):
    rows = [(5, "u", "same", None), (5, "u", "same", None), (None, "u", "same", None), (1, "u", "same", None)]
    write_archives(pages(spark, rows), f"{tmp_path}/odd")
    got = [(r.page_id, r.record_type, r.refers_to) for r in read_archives(spark, f"{tmp_path}/odd").collect()]
    assert sorted(got, key=str) == [(1, "revisit", 5), (5, "response", None), (5, "response", None), (None, "response", None)]
    write_archives(pages(spark, []), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0
