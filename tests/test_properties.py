"""Properties of the catalog flow on the sf0.01 tables."""

import os

from pyspark.sql import functions as F

from cratedig.plans.catalog import Catalog
from cratedig.sources import tables


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def _rows(df):
    return sorted(df.collect(), key=_key)


def test_results_do_not_depend_on_partition_count(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            cat = Catalog.from_folder(spark, folder)
            results.append((_rows(cat.features), _rows(cat.dead_letters)))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_playlists_together_equal_the_union_of_single_runs(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    raw = tables.responses(spark, folder)
    together = Catalog.from_raw(raw)
    ok = [r.playlist_id for r in together.pages.filter(F.col("verdict") == "ok")
          .select("playlist_id").orderBy("playlist_id").limit(4).collect()]
    union = []
    for pid in ok:
        single = Catalog.from_raw(raw)
        single.pages = single.pages.filter(F.col("playlist_id") == pid)
        union += single.features.collect()
    expected = together.features.filter(F.col("playlist_id").isin(ok))
    assert sorted(union, key=_key) == _rows(expected)
