import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tellerflow.operators.identity import identity_clusters
from tellerflow.operators.ranking import tile_of, with_global_rank

from .builders import clients


def test_global_rank_matches_row_number_with_a_hot_value(spark):
    rng = random.Random(3)
    # A third of the rows share value 0, the rest are spread out.
    rows = [(i, 0 if i % 3 == 0 else rng.randint(1, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v long")
    expected = df.withColumn("r", F.row_number().over(Window.orderBy("v", "id")))
    for parts in (1, 3, 17):
        got = with_global_rank(df, ["v", "id"], "r", num_partitions=parts)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_tiles_match_ntile(spark):
    for n in (1, 3, 4, 6, 7, 41):
        df = spark.range(1, n + 1).withColumnRenamed("id", "i")
        ours = df.select("i", tile_of("i", F.lit(n), 4).alias("t"))
        theirs = df.select("i", F.ntile(4).over(Window.orderBy("i")).alias("t"))
        assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, theirs.collect()))


def _components(rows):
    parent = {r[1]: r[1] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def link(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            named = None not in (a[2], a[3], a[6], b[2], b[3], b[6])
            same_name = named and (a[2].upper(), a[3].upper(), a[6]) == (b[2].upper(), b[3].upper(), b[6])
            if (a[4] is not None and a[4] == b[4]) or (a[5] is not None and a[5] == b[5]) or same_name:
                link(a[1], b[1])
    groups = {}
    for r in rows:
        groups.setdefault(find(r[1]), []).append(r[1])
    return {(c, min(g), len(g)) for g in groups.values() if len(g) > 1 for c in g}


def test_identity_clusters_match_brute_force(spark):
    import datetime as dt

    rng = random.Random(11)
    rows = []
    for k in range(120):
        email = f"e{rng.randint(0, 60)}@x" if rng.random() < 0.5 else None
        mobile = f"07{rng.randint(0, 80)}" if rng.random() < 0.5 else None
        first = rng.choice(["ann", "Ann", "bea", None])
        rows.append((k, f"CL{k:04d}", first, "Zulu", email, mobile, dt.date(1990, 1, rng.randint(1, 3)), "F", "P", "C", None))
    got = {tuple(r) for r in identity_clusters(clients(spark, rows)).collect()}
    assert got == _components(rows)
