"""Tables kept up to date against tables built anew."""

from __future__ import annotations

import random
from itertools import groupby

from pyspark.sql import functions as F

from postlens.plans import common, updates
from postlens.schemas import CAPTURE_SCHEMA
from postlens.session import fresh_path
from postlens.sinks.buckets import BucketTable
from postlens.sources.tables import read_seeds, read_table

DAY = 86_400_000


def test_relabelling_equals_a_full_labelling(spark, small):
    path = fresh_path(spark, "relabel")
    full = {r.id: r.classes for r in common.post_labels(spark, small, named=True).collect()}
    changed = {r.id: (r.old_classes, r.new_classes) for r in updates.relabel_after_seed_update(spark, small, path, buckets=8).collect()}
    table = BucketTable(spark, path, buckets=8)
    stored = {r.id: r.classes for r in table.rows().collect()}
    assert stored == full
    assert changed and all(new == full[i] and set(old) - {"none"} < set(new) for i, (old, new) in changed.items())

    # the same seeds again change nothing, also after a run that left an unfinished version
    rows = table.rows().limit(3).withColumn("classes", F.array(F.lit("half written")))
    rows.write.partitionBy("bucket").parquet(f"{path}/v=9/rows")
    assert updates.relabel_after_seed_update(spark, small, path, buckets=8).count() == 0
    assert {r.id: r.classes for r in table.rows().collect()} == full

    # and without the added seeds the table returns to its first state
    fewer = read_seeds(spark, small).where("source is null or source <> 'manual'")
    back = {r.id: (r.new_classes, r.old_classes) for r in updates.relabel(spark, small, table, fewer).collect()}
    assert back == changed


def plain_versions(captures):
    rows = []
    single = {(c[0], c[1]): c for c in captures}.values()
    for i, own in groupby(sorted(single, key=lambda c: c[:2]), key=lambda c: c[0]):
        runs = [list(g) for _, g in groupby(own, key=lambda c: c[3:])]
        starts = [g[0][1] for g in runs] + [None]
        rows += [(i, k + 1, *g[0][3:], starts[k], starts[k + 1], len(g)) for k, g in enumerate(runs)]
    return sorted(rows)


def test_deliveries_in_any_order_give_the_same_versions(spark):
    rng = random.Random(1)
    # made-up captures: contents change and return, some are null, and some differ by a blank only
    captures = [
        (i, t, rng.choice(["tweets", "tweet_recrawl"]), "name", rng.choice(["a", "a", "a ", None]), None, "place")
        for i in range(20) for t in rng.sample(range(0, 4 * DAY, DAY // 7), rng.randrange(1, 20))
    ]
    want = plain_versions(captures)
    for seed in (2, 3):
        rng = random.Random(seed)
        path = fresh_path(spark, "versions")
        tables = [BucketTable(spark, f"{path}/{name}", buckets=4) for name in ("captures", "versions")]
        shuffled = rng.sample(captures, len(captures))
        for part in (shuffled[:90], shuffled[60:61], shuffled[50:], []):
            updates.add_captures(*tables, spark.createDataFrame(part, CAPTURE_SCHEMA))
        columns = ("id", "version", "user_name", "text", "place_id", "place_full_name", "valid_from", "valid_to", "captures")
        assert sorted(tuple(r) for r in tables[1].rows().select(*columns).collect()) == want


def test_sample_captures(spark, small):
    captures = [tuple(r) for r in read_table(spark, small, "post_captures").collect()]
    assert sorted(tuple(r) for r in updates.post_version_history(spark, small).collect()) == plain_versions(captures)

    want = {}
    for i, own in groupby(sorted(set(captures), key=lambda c: c[0]), key=lambda c: c[0]):
        own = list(own)
        if len({c[2] for c in own}) == 2:
            fields = {"author_name": {c[3] for c in own}, "place": {c[5:] for c in own}, "text": {c[4] for c in own}}
            want[i] = ([f for f, values in fields.items() if len(values) > 1], len({c[1] for c in own}))
    assert {r.id: (r.changed, r.captures) for r in updates.recrawl_changed_fields(spark, small).collect()} == want
