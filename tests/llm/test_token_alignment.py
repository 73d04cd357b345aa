"""Alignments of two tokenizers against a comparison of every two tokens."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postlens.llm import token_alignment
from postlens.llm.token_alignment import align_documents, aligned_documents, byte_symbols


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (token_alignment.BYTE_FILE, token_alignment.PIECE_FILE)]


def brute_force(rows, files):
    """Ids and byte ranges from the tokenizers' own files; links from all pairs of tokens near each other."""
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=files[1])
    symbols = byte_symbols()

    def ranges(tokens):
        at, out = 0, []
        for token in tokens:
            out.append((at, at + len(token)))
            at += len(token)
        return out

    documents, count = [], Counter()
    for doc_id, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        tokens_a = [bytes(symbols[c] for c in first.id_to_token(i)) for i in a]
        tokens_b = [
            bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in zip(b, map(second.id_to_piece, b))
        ]
        if not text or not b"".join(tokens_a) == b"".join(tokens_b) == (" " + text).encode():
            documents.append((doc_id, [], [], [], ""))
            continue
        at_a, at_b = ranges(tokens_a), ranges(tokens_b)
        links, low = [], 0
        for i, (s, e) in zip(a, at_a):
            while at_b[low][1] <= s:
                low += 1
            k = low
            while k < len(b) and at_b[k][0] < e:
                links.append((i, b[k]))
                k += 1
        count.update(links)
        groups = []
        last = 0
        for end in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            own = [",".join(str(i) for i, (s, _) in zip(ids, at) if last <= s < end) for ids, at in ((a, at_a), (b, at_b))]
            groups.append("|".join(own))
            last = end
        documents.append((doc_id, a, b, links, ";".join(groups)))
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    return sorted(
        (d, len(a), len(b), groups.count("|"), len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links), groups)
        for d, a, b, links, groups in documents
    )


TEXTS = [
    None, "", " ", "a", "The  quick\tbrown\r\nfox's  1234567 jumps!!", "naïve café — 東京 😀  x", "holds ▁ itself",
    "<|endoftext|> and <s> are plain", "\x00 zero", "   leading and trailing   ", "the the the quick", "word" * 3000,
]


def test_equals_comparison_of_all_tokens(spark, files):
    rows = list(enumerate(TEXTS * 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(tuple(r) for r in align_documents(docs, *files).collect()) == brute_force(rows, files)


def test_several_chunks_share_their_counts(spark, files, small, monkeypatch):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet")).filter("length(text) < 3000").select("doc_id", "text")
    expected = brute_force([tuple(r) for r in docs.collect()], files)
    whole = token_alignment.align_chunks
    monkeypatch.setattr(token_alignment, "align_chunks", lambda *a: whole(*a, chunk_bytes=20_000))
    assert sorted(tuple(r) for r in align_documents(docs, *files).collect()) == expected


def test_digests(spark, files, small):
    rows = {r.doc_id: r for r in aligned_documents(spark, small).collect()}
    docs = spark.read.parquet(os.path.join(small, "documents.parquet")).select("doc_id", "text").collect()
    expected = brute_force([tuple(r) for r in docs if len(r.text or "") < 500], files)
    for doc_id, n_a, n_b, n_groups, n_links, _, _, groups in expected:
        row = rows[doc_id]
        digest = sha256(groups.encode()).hexdigest() if groups else ""
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups_sha256) == (n_a, n_b, n_groups, n_links, digest)
    assert len(rows) == len(docs)


def test_odd_rows(spark, files):
    kind = "chunk int, doc_id long, text string, groups string, pairs int"
    rows = [(1, None, "one two", "x", 1), (2, 5, "one two", None, None), (2, 5, "one two", None, None), (3, 6, None, "y", 0)]
    got = [tuple(r) for r in align_documents(spark.createDataFrame(rows, kind), *files).collect()]
    expected = brute_force([(r[1] or 0, r[2]) for r in rows], files)
    assert sorted((r[0] or 0, *r[1:]) for r in got) == expected
    assert align_documents(spark.createDataFrame(rows[3:], kind), *files).first().n_links == 0
    assert align_documents(spark.createDataFrame([], kind), *files).count() == 0
