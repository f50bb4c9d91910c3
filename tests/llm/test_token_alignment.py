"""Alignment of two tokenizers against whole-text encoding and a plain overlap search."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from conftest import scale_path
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabsift.llm import token_alignment
from tabsift.llm.encoding import vocabulary_file
from tabsift.llm.token_alignment import Tokens, align_tokenizers, token_alignment_report, token_ends
from tabsift.session import stored

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    parts = ["the", "straße", "日本語", "𝄞", "naïve", "<|endoftext|>", "<s>", "<0x41>", "\n", "\t", " ", "  ", "\r\n", "é", "\x1c", " ", "12345", "don't", "ﬁ", "\x00", "　"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " ", "  "]) for _ in range(rng.randint(1, 40))) for _ in range(120)]
    return [*texts, None, "", " ", "  ", "\n", "a", " a", "a ", "a▁b", "x" * 3000, "word " * 5000, "the the", "the the"]


def expected_alignment(texts: dict) -> dict[int, tuple]:
    """Encode whole texts, place tokens by their bytes, and compare every token with every other that may overlap."""
    first, second = Tokenizer.from_file(vocabulary_file(FIRST)), SentencePieceProcessor(model_file=vocabulary_file(SECOND))
    first.encode_special_tokens = True
    table = token_alignment.byte_level_alphabet()
    linked, out, holders = {}, {}, defaultdict(set)
    for i, text in texts.items():
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(table[c] for c in first.id_to_token(x)) for x in a]
        b_bytes = [bytes([int(second.id_to_piece(x)[3:5], 16)]) if second.is_byte(x) else second.id_to_piece(x).replace("▁", " ").encode() for x in b]
        if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            out[i] = (0, 0, 0, 0, "")
            linked[i] = []
            continue
        owner = [k for k, x in enumerate(a_bytes) for _ in x], [k for k, x in enumerate(b_bytes) for _ in x]
        links = set(zip(*owner, strict=True))
        linked[i] = [(a[x], b[y]) for x, y in links]
        cuts = [k + 1 for k in range(len(owner[0])) if all(k + 1 == len(o) or o[k] != o[k + 1] for o in owner)]
        groups, start = [], 0
        for end in cuts:
            groups.append("|".join(",".join(str(ids[k]) for k in dict.fromkeys(o[start:end])) for ids, o in zip((a, b), owner, strict=True)))
            start = end
        out[i] = (len(a), len(b), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest())
        for pair in linked[i]:
            holders[pair].add(i)
    most = Counter()
    for (a, _), docs in holders.items():
        most[a] = max(most[a], len(docs))
    return {i: (*out[i], sum(len(holders[p]) == most[p[0]] for p in linked[i]), sum(len(holders[p]) for p in linked[i])) for i in texts}


@pytest.mark.parametrize(("chunk", "remembered"), [(1 << 20, 700_000), (50, 60)])
def test_alignment(spark, monkeypatch, chunk, remembered):
    monkeypatch.setattr(token_alignment, "CHUNK_WORDS", chunk)
    monkeypatch.setattr(token_alignment, "REMEMBERED", remembered)
    texts = dict(enumerate(made_up_texts()))
    # the other columns clash with names that the operator uses itself
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in texts.items()], "doc_id long, text string, pairs string, chunk int, n int")
    found = align_tokenizers(docs.repartition(3), vocabulary_file(FIRST), vocabulary_file(SECOND))
    rows = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in found.collect()}
    expected = expected_alignment(texts)
    assert rows == expected
    assert sum(v[0] == 0 for v in expected.values()) < len(texts) / 2
    assert align_tokenizers(docs.limit(0), vocabulary_file(FIRST), vocabulary_file(SECOND)).count() == 0


def test_rows_without_or_with_shared_ids_count_by_themselves(spark):
    docs = spark.createDataFrame([(None, "the"), (3, "the"), (3, "the"), (None, None)], "doc_id long, text string")
    found = align_tokenizers(docs, vocabulary_file(FIRST), vocabulary_file(SECOND)).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.n_best, r.count_sum) for r in found) == [(0, 0, 0, 0), (0, 1, 1, 3), (3, 1, 1, 3), (3, 1, 1, 3)]


def test_long_texts_are_stored_in_row_groups_of_a_few_chunks(spark, monkeypatch):
    tables = []

    def kept(*args, **options):
        tables.append(stored(*args, **options))
        return tables[-1]

    monkeypatch.setattr(token_alignment, "stored", kept)
    rng = random.Random(2)
    texts = [" ".join(map(str, rng.choices(range(100, 1000), k=1_100_000))) for _ in range(4)]  # made up for the test
    found = align_tokenizers(spark.createDataFrame(enumerate(texts), "doc_id long, text string").coalesce(1), vocabulary_file(FIRST), vocabulary_file(SECOND))
    assert found.count() == 4
    footers = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in tables[0].inputFiles()]
    assert sum(x.num_rows for x in footers) == sum(x.num_row_groups for x in footers) == 4
    assert not any(x.row_group(0).column(k).is_stats_set for x in footers for k in range(x.num_columns))


@pytest.mark.parametrize("spans", [[(0, 1), (1, 2), (1, 2), (2, 3)], [(0, 1), (1, 1), (1, 2), (2, 3)]])
def test_tokens_inside_a_character_end_by_their_bytes(spans):
    begins, ends = np.array(spans).T  # a space, the two halves of a character of four bytes, a letter
    tokens = Tokens(np.zeros(4, int), begins, ends, np.array([4]))
    assert token_ends(tokens, np.array([1, 2, 2, 1]), np.array([0, 1, 5, 6])).tolist() == [1, 3, 5, 6]


def test_report_on_tables_with_odd_rows(spark, data_root):
    folder = scale_path(data_root, "odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in token_alignment_report(spark, folder).collect()}
    assert found == expected_alignment(texts)
