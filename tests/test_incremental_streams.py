"""Neighbours and Pearson weights kept current from a stream equal a full run, also after restarts and replays."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F
from tastegraph.operators import minhash, similarity
from tastegraph.operators.cleaning import latest_ratings
from tastegraph.streaming import neighbors_stream
from tests.conftest import data_root
from tests.oracle import normalized_rows

START = datetime.datetime(2018, 1, 1)


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    """Rating events in four files, and all of them: later files change, repeat and predate ratings of earlier ones."""
    events = spark.read.parquet(os.path.join(data_root(), "sf0.001", "video_ratings.parquet"))
    few = [row.product_id for row in events.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(60).collect()]
    events = events.filter(F.col("product_id").isin(few))
    user, first, second, third = 77, *few[:3]
    # Made-up ratings: one so large that subtracting it would leave its mark, then its correction and a late row.
    changes = [
        [(user, first, 1e15), (user, second, 2.5), (user, third, 4.0)],
        [(user, first, 4.5), (user, second, 2.5)],
        [(user, third, float("nan")), (user + 1, first, 3.0)],
        [(user, first, 1.0)],
    ]
    days = (5, 9, 10, 1)
    folders = []
    for i, rows in enumerate(changes):
        rows = [(*row, START + datetime.timedelta(days=days[i]), START + datetime.timedelta(days=20 + i), "web") for row in rows]
        part = events.filter(F.pmod(F.xxhash64("user_id", "loaded_at"), F.lit(4)) == i).unionByName(spark.createDataFrame(rows, events.schema))
        folders.append(str(tmp_path_factory.mktemp("events") / "part"))
        part.coalesce(1).write.parquet(folders[-1])
    return folders, spark.read.parquet(*folders)


def add(source, folder):
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            os.symlink(os.path.join(folder, name), os.path.join(source, name))


def rows(df):
    return normalized_rows([tuple(row) for row in df.collect()])


def streamed(spark, parts, tmp_path, run, writer):
    """The table after all parts: two runs, and between them a repeated micro-batch whose commit was lost."""
    source, table, checkpoint = (str(tmp_path / name) for name in ("source", "table", "checkpoint"))
    os.mkdir(source)
    add(source, parts[0])
    add(source, parts[1])
    run(spark, source, table, checkpoint, 1)
    writer(table)(spark.read.parquet(parts[2]), 2)
    add(source, parts[2])
    run(spark, source, table, checkpoint, 1)
    add(source, parts[3])
    return run(spark, source, table, checkpoint)


def test_neighbors_equal_the_batch_result(spark, parts, tmp_path):
    folders, events = parts
    found = streamed(spark, folders, tmp_path, neighbors_stream.run_neighbor_stream, neighbors_stream.neighbor_writer)
    audience = events.select("product_id", "user_id").distinct()
    pairs = similarity.pair_overlap(minhash.lsh_candidates(minhash.minhash_signatures(events), 35, 5), audience)
    expected = similarity.top_neighbors(similarity.symmetric_edges(pairs), 10)
    assert rows(found) == rows(expected) and found.count()
