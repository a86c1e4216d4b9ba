"""Round trips of web archives, and archives damaged on purpose."""

import base64
import hashlib
import random

import pytest
import zstandard

from gridscore.llm import warc


def test_round_trip(spark):
    rng = random.Random(13)
    word = lambda: "".join(rng.choices("abcdeé", k=6))
    rows = [(i, f"http://x/{i}", "<p>" + " ".join(word() for _ in range(rng.randint(0, 50))) + "</p>") for i in range(400)]
    rows += [(1000 + i, "http://x/ a\r\nWARC-Type: no", "same page") for i in range(50)]
    rows += [(2000, None, None), (2001, "u", ""), (2002, "long", "x\r\n\r\n" * 100_000), (None, "no id", "alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS digest", "2 AS stored")
    archives = warc.write_archives(pages)
    assert sum(r.records for r in archives.collect()) == len(rows)
    found = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert len(found) == len(rows)
    last = {}
    for i, _, html in rows:
        last[html or ""] = i
    for i, url, html in rows:
        payload, r = (html or "").encode(), found[i]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        stored = last[html or ""]
        assert (r.record_type, r.refers_to) == (("response", None) if stored == i else ("revisit", stored))
        assert r.payload == (payload if stored == i else None)
    assert found[0].url == "http://x/0" and found[1000].url == "http://x/%20a%0D%0AWARC-Type:%20no"


def test_small_payloads_are_all_stored(spark):
    pages = spark.createDataFrame([(1, "a", "abc"), (2, "b", "abc"), (3, "c", "abcd"), (4, "d", "abcd")],
                                  "page_id long, url string, html string")
    found = warc.read_archives(warc.write_archives(pages, min_shared_bytes=4), payloads=False).collect()
    assert {r.page_id: r.refers_to for r in found} == {1: None, 2: None, 3: 4, 4: None}
    assert warc.read_archives(warc.write_archives(pages.where("false"))).count() == 0


def test_dictionaries(tmp_path):
    records = [warc.record(i, "u", b"page " * 30 + str(i).encode() * 9, None, "2020-01-01T00:00:00Z") for i in range(300)]
    path = str(tmp_path / "a.warc.zst")
    assert warc.write_archive(path, iter(records)) == 300
    data = (tmp_path / "a.warc.zst").read_bytes()
    assert data[:4] == bytes.fromhex("5d2a4d18")
    assert list(warc._frames(path)) == records
    # The dictionary may itself be compressed.
    length = int.from_bytes(data[4:8], "little")
    packed = zstandard.compress(data[8:8 + length])
    (tmp_path / "b").write_bytes(data[:4] + len(packed).to_bytes(4, "little") + packed + data[8 + length:])
    assert list(warc._frames(str(tmp_path / "b"))) == records
    # Cut off on purpose.
    (tmp_path / "c").write_bytes(data[:-3])
    with pytest.raises(ValueError, match="cut off"):
        list(warc._frames(str(tmp_path / "c")))


def test_damaged_records_are_refused():
    good = warc.record(1, "u", b"payload", None, "2020-01-01T00:00:00Z")
    assert warc.parsed(good)["payload"] == b"payload"
    # Damaged on purpose.
    for bad in (good[:-1], good.replace(b"payload", b"pay1oad"), good.replace(b"WARC/1.1", b"HTTP/1.1"), b"WARC/1.1"):
        with pytest.raises((ValueError, KeyError)):
            warc.parsed(bad)
