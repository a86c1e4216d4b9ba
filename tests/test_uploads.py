"""Uploaded survey files against rows worked out by hand."""

import pyarrow as pa

from gridscore.plans.validation import load_uploads

# Made up: two small files with the faults that uploads have.
HEADER = '"Supplier\nno.",' + ",".join("abcdefghijklmno") + "\r\n"
CSV = HEADER + '7,"Ann ""A"", Ltd\r\n2nd line", Chile ,12 300,1,-,n/a,,5%,6,7,8,9,10,11,12\r\n\r\n' \
    + "x,N,C" + ",1" * 13 + "\n9,N\n" + '8,"",""' + "," * 13
TSV = "header\n5\tB, C\tPeru" + "\t2" * 9 + "\r\n" + "5\tB\tPeru" + "\t2" * 13 + "\n99999999999999999999" + "\t" * 11 + "\n"


def test_uploaded_files(spark, scratch):
    files = spark.createDataFrame([(1, "csv", CSV), (2, "tsv", TSV), (3, "csv", None), (4, "csv", ""), (5, "tsv", "only\ta header")],
                                  "upload_id long, file_format string, content string")
    loaded = load_uploads(files, f"{scratch}/loaded")
    rows = [tuple(r) for r in loaded.drop("place", "record").collect()]
    assert sorted((r.upload_id, r.place) for r in loaded.collect()) == [(1, n) for n in range(4)] + [(2, n) for n in range(3)]
    none = (None,) * 16
    assert sorted(rows, key=str) == sorted([
        (1, False, 7, 'Ann "A", Ltd\r\n2nd line', " Chile ", 12300.0, 1.0, None, None, None, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 11.0, 12.0),
        (1, True, *none), (1, True, *none), (1, False, 8, *none[1:]),
        (2, False, 5, "B, C", "Peru", *[2.0] * 9, *none[:4]), (2, True, *none), (2, True, *none)], key=str)
    rejected = spark.read.parquet(f"{scratch}/loaded/rejected=true")
    assert {r.record for r in rejected.collect()} == {
        "x,N,C" + ",1" * 13, "9,N", "5\tB\tPeru" + "\t2" * 13, "99999999999999999999" + "\t" * 11}
