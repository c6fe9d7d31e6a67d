"""Streaming jobs over a request log split into several files: resume, redelivery, exactly once."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from versus.streaming import jobs, sinks


def _split(src: str, dest: str, parts: int, extra_copies: int = 5) -> list[str]:
    """Write the table as ``parts`` files in row order; the last file also repeats a few
    rows of the first one, like redelivered requests."""
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(dest, exist_ok=True)
    paths = []
    step = (n + parts - 1) // parts
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if i == parts - 1:
            chunk = pa.concat_tables([chunk, table.slice(0, extra_copies)])
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


@pytest.fixture()
def staged(tiny, workdir):
    src = os.path.join(tiny, "pair_requests.parquet")
    stage = os.path.join(workdir, "all")
    _split(src, stage, 3)
    incoming = os.path.join(workdir, "incoming")
    os.makedirs(incoming)
    return stage, incoming


def _move(stage, incoming, name):
    os.link(os.path.join(stage, name), os.path.join(incoming, name))


def test_replayed_batch_is_read_once(spark, workdir):
    # Made-up keyed rows; batch 0 is written twice, as after a failure before its commit.
    out = os.path.join(workdir, "log")
    write = sinks.batch_writer(out)
    first = spark.createDataFrame([(1, 5), (2, 7)], "k long, v long")
    write(first, 0)
    write(first, 0)
    write(spark.createDataFrame([(1, 6)], "k long, v long"), 1)
    got = sorted(map(tuple, sinks.read_upserted(spark, out, ["k"], "k long, v long").collect()))
    assert got == [(1, 6), (2, 7)]
    assert sinks.read_log(spark, out).count() == 3
    snap = os.path.join(workdir, "snapshot")
    sinks.compact(spark, out, ["k"], "k long, v long", snap)
    assert sorted(map(tuple, spark.read.parquet(snap).collect())) == [(1, 6), (2, 7)]


def test_unfinished_attempt_is_ignored(spark, workdir):
    # Made-up rows; an attempt without its success marker stands for a crash during the commit.
    out = os.path.join(workdir, "log")
    sinks.batch_writer(out)(spark.createDataFrame([(1, 5), (2, 7)], "k long, v long"), 0)
    broken = f"{out}/{sinks.BATCH}=0/{sinks.ATTEMPT}=a0"
    spark.createDataFrame([(1, 5)], "k long, v long").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(broken)
    assert sorted(map(tuple, sinks.read_upserted(spark, out, ["k"], "k long, v long").collect())) == [(1, 5), (2, 7)]
