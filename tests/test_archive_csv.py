"""Archive CSV files are read by their own headers; the files are made up for the tests."""

from barworks.sources.archive import parse_bars, read_archive_csv


def put(folder, name, text):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_columns_are_bound_by_each_files_header(spark, tmp_path):
    put(tmp_path, "A/1.csv", "Timestamp,Open,High\n1,10,20\n2,11,21\n")
    put(tmp_path, "A/2.csv", "﻿High,Timestamp,Open,Extra\n30,3,12,\"x, y\"\n\n31,4,,z\n")
    put(tmp_path, "B/1.csv", "Open,Timestamp\n5,9\n")
    put(tmp_path, "B/2.csv", "Timestamp,Open,High\n")
    rows = read_archive_csv(spark, f"{tmp_path}/*/*.csv").orderBy("seq").collect()
    assert [(r.seq, r.symbol, r.Timestamp, r.Open, r.High, r.Extra) for r in rows] == [
        (0, "A", "1", "10", "20", None),
        (1, "A", "2", "11", "21", None),
        (2, "A", "3", "12", "30", "x, y"),
        (3, "A", "4", None, "31", "z"),
        (4, "B", "9", "5", None, None),
    ]


def test_positions_hold_over_many_splits(spark, tmp_path):
    lines = "".join(f"{i},{i * 2}\n" for i in range(5000))
    put(tmp_path, "A/1.csv", "Timestamp,Open\n" + lines)
    put(tmp_path, "A/2.csv", "Open,Timestamp\n" + "".join(f"{i * 2},{i}\n" for i in range(5000, 6000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    try:
        rows = parse_bars(read_archive_csv(spark, f"{tmp_path}/A/*.csv")).select("seq", "Open").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.seq, int(r.Open)) for r in rows) == [(i, 2 * i) for i in range(6000)]
