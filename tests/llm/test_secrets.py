"""Secret spans against a plain search; random keys found, ordinary strings left alone.

All credentials here are made up for the test.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

from pyspark.sql import functions as F

from postlens.llm.secrets import find_secrets, redacted, secret_spans

BASE = {
    "assign": (r"((?:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I, 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 0, 16),
    "hex": (r"[0-9a-f]+", 0, 0, 32),
}


def base_spans(text):
    found = []
    for order, (kind, (pattern, flags, group, least)) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text or "", flags | re.ASCII):
            if len(m[group]) >= least:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [name for *_, name in sorted(found)]


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_base_spans_of_sample_tables(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet")).collect()
    got = by_id(secret_spans(spark, small))
    for doc in docs:
        names = base_spans(doc.text)
        row = got[doc.doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert set(names) <= set(filter(None, row.spans.split(",")))
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(n.startswith(k) for n in names) for k in BASE]


def test_made_up_credentials(spark):
    rng = random.Random(4)
    key = base64.b64encode(rng.randbytes(45)).decode()
    name = "the_quick_brown_fox_jumps_over_the_lazy_dog_again_and_again"
    texts = [
        "é𝄞 password = 'hunter22x' and token=secret:abcdefgh12 then Token: \"short\"",
        "AKIAABCDEFGHIJKL AKIASHORT xAKIAAKIAAKIAAKIA0",
        "0" * 31 + "g" + "0a" * 16 + " passwd:" + "f" * 40,
        f"see {key} now",
        f"see {name} and supercalifragilisticexpialidocious now",
        "20260101120000000000000000",
        None,
        "",
        "api_key=" + "Z9" * 30_000,
        "token = aaaaaaaa " * 300,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_secrets(docs.withColumn("base_spans", F.lit("taken")).withColumn("n", F.lit(1)))
    kinds = ["assign", "access", "hex", "random"]
    rows = by_id(found.withColumn("clean", redacted(F.col("text"), F.col("secret_spans"))))
    for i, text in enumerate(texts):
        assert [f"{kinds[s.order]}:{s.start}:{s.end}" for s in rows[i].base_spans] == base_spans(text)
    assert [(s.order, s.start, s.end) for s in rows[3].secret_spans] == [(3, 4, 4 + len(key))]
    assert rows[3].clean == "see [secret] now"
    assert rows[4].secret_spans == [] and rows[4].clean == texts[4]
    assert rows[5].secret_spans == [] and rows[6].clean is None
    assert rows[8].clean == "[secret]"
    assert find_secrets(docs.limit(0)).count() == 0


def test_few_false_discoveries(spark):
    rng = random.Random(5)
    syllables = "the ing tion er con pro ment an re ver lich keit ung ge be ou on al ta ra".split()
    words = ["".join(rng.choice(syllables) for _ in range(rng.randrange(7, 14))) for _ in range(3000)]
    keys = [base64.b64encode(rng.randbytes(30)).decode() for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(words + keys)), "doc_id long, text string")
    hits = [r.doc_id for r in find_secrets(docs).filter(F.size("secret_spans") > 0).collect()]
    assert sum(i >= 3000 for i in hits) >= 95
    assert sum(i < 3000 for i in hits) <= 5
