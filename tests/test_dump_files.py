"""Scanning raw dump files: names, landing times and line numbers, across gzip and split plain files."""

from __future__ import annotations

import gzip

from tidewatch.sources.dumps import read_dump_files


def test_read_dump_files_numbers_lines(spark, tmp_path):
    # Made-up dump files: one gzip, one decompressed copy large enough to be split.
    raw = tmp_path / "raw"
    raw.mkdir()
    gz_lines = [f"en Title_{i} {i} 0" for i in range(1, 501)]
    with gzip.open(raw / "pageviews-20251210-160000.gz", "wt", encoding="utf-8") as fh:
        fh.write("\n".join(gz_lines) + "\n")
    csv_lines = [f"de Seite_{i:06d} {i} 0" for i in range(1, 20001)]
    (raw / "pageviews-20251210-170000.csv").write_text("\n".join(csv_lines) + "\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_dump_files(spark, str(raw)).toPandas()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    gz = df[df["file_name"] == "pageviews-20251210-160000.gz"].sort_values("line_no")
    assert gz["line"].tolist() == gz_lines and gz["line_no"].tolist() == list(range(1, 501))
    plain = df[df["file_name"] == "pageviews-20251210-170000.gz"].sort_values("line_no")
    assert plain["line"].tolist() == csv_lines and plain["line_no"].tolist() == list(range(1, 20001))
    assert df.groupby("file_name")["landed_at"].nunique().eq(1).all()
