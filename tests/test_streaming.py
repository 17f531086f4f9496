"""Streaming ingest and the streaming training table survive a restart and
give exactly the batch results.  Input files are made up by the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from helpers import assert_same_rows
from tillroll.operators import features as feat
from tillroll.sources.tables import PURCHASE_LINE_SCHEMA
from tillroll.streaming.batches import stream_folder
from tillroll.streaming import landing_stream, training_stream

HEADER = ",customer_id,date,quantity,price,product_id,product_category,country"


def write_file(root, name, rows, crlf=False):
    end = "\r\n" if crlf else "\n"
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(end.join([HEADER, *rows]) + end, encoding="utf-8")


def test_landing_stream_with_a_new_checkpoint_returns_every_line_once(spark, tmp_path):
    landing_root, out = tmp_path / "landing", str(tmp_path / "out")
    for n in (1, 2):
        write_file(landing_root, f"inbound/2021-01-0{n}/f.csv", [f"0,{n},20210101,1,2.50,7,a,France"])
        ckpt = str(tmp_path / f"ckpt{n}")
        landing_stream.start_landing_ingest(spark, str(landing_root), out, ckpt).awaitTermination()
    assert sorted(r["customer_id"] for r in landing_stream.ingested_rows(spark, out, ckpt).collect()) == [1, 2]


def test_large_streamed_file_is_numbered_across_splits(spark, tmp_path):
    rows = [f"{n},{n + 2},20210101,1,2.50,7,{'x' * (n % 50)},France" for n in range(3000)]
    write_file(tmp_path / "landing", "inbound/2021-01-01/large.csv", rows)
    write_file(tmp_path / "landing", "inbound/2021-01-01/no_lines.csv", [])
    where = str(tmp_path / "out"), str(tmp_path / "ckpt")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        landing_stream.start_landing_ingest(spark, str(tmp_path / "landing"), *where).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    # Each made-up customer id is the number of its line.
    loaded = landing_stream.ingested_rows(spark, *where).select("line_no", "customer_id").collect()
    assert sorted(map(tuple, loaded)) == [(n + 2, n + 2) for n in range(3000)]
    counts = {r[0].split("/")[-1]: tuple(r[1:]) for r in landing_stream.ingested_row_counts(spark, *where).collect()}
    assert counts == {"large.csv": (3000, 3000, 0), "no_lines.csv": (0, 0, 0)}


def test_many_small_files_are_taken_in_one_batch(spark, tmp_path):
    for n in range(20):
        write_file(tmp_path / "landing", f"inbound/2021-01-01/f{n}.csv", [f"0,{n},20210101,1,2.50,7,a,France"])
    where = str(tmp_path / "out"), str(tmp_path / "ckpt")
    landing_stream.start_landing_ingest(spark, str(tmp_path / "landing"), *where).awaitTermination()
    assert sorted(r["customer_id"] for r in landing_stream.ingested_rows(spark, *where).collect()) == list(range(20))
    assert len(list((tmp_path / "out").glob("stream-*/raw/batch_id=*"))) == 1


# Made-up purchase lines, delivered in three chunks; the last holds a late line.
CHUNKS = [
    [(0, 1, "20210101", 1, "5.00", 1, "a", "X"), (1, 2, "20210201", 1, "7.00", 2, "a", "Y")],
    [(2, 1, "20210415", 1, "3.00", 3, "a", "X"), (3, 3, "bad", 1, "1.00", 4, "a", "Z")],
    [(4, 2, "20210120", 1, None, 5, "a", "Y"), (5, 2, "20210410", 2, "9.00", 6, "a", "Y"),
     (5, 2, "20210410", 2, "9.00", 6, "a", "Y")],
]


def as_lines(spark, rows):
    typed = [r[:4] + (Decimal(r[4]) if r[4] else None,) + r[5:] for r in rows]
    return spark.createDataFrame(typed, PURCHASE_LINE_SCHEMA)


@pytest.mark.parametrize("compact_every", [0, 2])
def test_training_stream_equals_batch_table(spark, tmp_path, compact_every):
    source, folder, ckpt = str(tmp_path / "src"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    for i, chunk in enumerate(CHUNKS):
        as_lines(spark, chunk).coalesce(1).write.mode("append").parquet(source)
        if i != 1:
            training_stream.start_training_stream(
                spark, source, PURCHASE_LINE_SCHEMA, folder, ckpt, compact_every=compact_every
            ).awaitTermination()
    got = training_stream.current_training_table(spark, folder, ckpt)
    usable = feat.usable_lines(as_lines(spark, [r for c in CHUNKS for r in c]))
    expected = feat.training_table(usable, feat.resolve_horizon(usable))
    assert_same_rows(got, [tuple(r) for r in expected.collect()])
    assert got.count() == 2
    if compact_every:
        for merged in ("aggregates", "pending"):
            assert list((tmp_path / "state").glob(f"stream-*/{merged}/batch_id=1/_SUCCESS"))
            assert training_stream._batch_ids(spark, f"{stream_folder(spark, folder, ckpt)}/{merged}") == [1]


def test_training_stream_takes_many_files_in_one_batch(spark, tmp_path):
    source, folder, ckpt = str(tmp_path / "src"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    for chunk in CHUNKS:
        as_lines(spark, chunk).coalesce(1).write.mode("append").parquet(source)
    training_stream.start_training_stream(spark, source, PURCHASE_LINE_SCHEMA, folder, ckpt).awaitTermination()
    assert training_stream._batch_ids(spark, f"{stream_folder(spark, folder, ckpt)}/horizon") == [0]
    assert training_stream.current_training_table(spark, folder, ckpt).count() == 2


def test_training_stream_updates_only_customers_concerned(spark, tmp_path):
    source, folder, ckpt = str(tmp_path / "src"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    # Made-up purchases: (customer, date), in batches; customer 1 never buys again.
    batches = [
        [(1, "20200101"), (2, "20210101"), (3, "20210301")],
        [(4, "20210310")],
        [(None, "20210310"), (4, "unknown")],
        [(4, "20210430"), (2, "20200505")],
        [(5, "20220101")],
    ]
    seen, changed = [], []
    for n, batch in enumerate(batches):
        rows = [(10 * n + k, c, d, 1, "2.50", 1, "a", "X") for k, (c, d) in enumerate(batch)]
        seen += rows
        as_lines(spark, rows).coalesce(1).write.mode("append").parquet(source)
        training_stream.start_training_stream(
            spark, source, PURCHASE_LINE_SCHEMA, folder, ckpt, compact_every=3
        ).awaitTermination()
        usable = feat.usable_lines(as_lines(spark, seen))
        expected = feat.training_table(usable, feat.resolve_horizon(usable))
        got = training_stream.current_training_table(spark, folder, ckpt)
        assert_same_rows(got, [tuple(r) for r in expected.collect()])
        batch_changes = spark.read.parquet(f"{stream_folder(spark, folder, ckpt)}/changes/batch_id={n}")
        changed.append(sorted(r["customer_id"] for r in batch_changes.collect()))
    # The cutoff, 60 days before the latest date, passes customer 2's purchase with the second batch
    # and customer 3's with the fourth.
    assert changed == [[1, 2, 3], [2, 4], [], [2, 3, 4], [4, 5]]
