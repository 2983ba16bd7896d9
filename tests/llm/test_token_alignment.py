"""Aligned tokens against a plain version that compares all byte ranges."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.conftest import data_dir
from zilex.llm import jobs
from zilex.llm.bpe import byte_letters
from zilex.llm.token_alignment import Aligner, align_texts, last_tokens, score_links

TEXTS = [None, "", " ", "a", "It's  HERE; we'll\n\tgo on", "ΑΣ ß é 中文 🙂🙂 ١٢٣", "a▁b", "a<|endoftext|>b <s> <0x41>",
         "x" * 3000, "the cat and the hat, the cat and the hat", " " * 60000 + "x", "\x00\x1c\x85", "the cat and the hat"]


@pytest.fixture(scope="module")
def plain_tokens():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = {letter: byte for byte, letter in byte_letters().items()}

    def b_bytes(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(text):
        if not text:
            return [], []
        a_ids = a.encode(" " + text, add_special_tokens=False).ids
        sides = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a_ids], [(i, b_bytes(i)) for i in b.encode(text)]
        if any(b"".join(token for _, token in side) != (" " + text).encode() for side in sides):
            return [], []
        return sides

    return encode


def plain_alignment(sides):
    """Ranges, cuts and overlapping pairs, one token at a time."""
    ranges = []
    for side in sides:
        end, own = 0, []
        for i, token in side:
            own.append((i, end, end + len(token)))
            end += len(token)
        ranges.append(own)
    cuts = sorted({r[2] for r in ranges[0]} & {r[2] for r in ranges[1]})
    groups, begin = [], 0
    for cut in cuts:
        groups.append("|".join(",".join(str(i) for i, s, e in own if begin <= s and e <= cut) for own in ranges))
        begin = cut
    links, first = [], 0
    for i, s, e in ranges[0]:
        while first < len(ranges[1]) and ranges[1][first][2] <= s:
            first += 1
        for j, t, f in ranges[1][first:]:
            if t >= e:
                break
            links.append((i, j))
    return groups, links


def check(rows, texts, encode):
    plain = {key: (encode(text)) for key, text in texts.items()}
    aligned = {key: plain_alignment(sides) for key, sides in plain.items()}
    counts = Counter(link for _, links in aligned.values() for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    assert len(rows) == len(texts)
    for row in rows:
        groups, links = aligned[row.doc_id]
        written = ";".join(groups)
        assert (row.n_a, row.n_b) == tuple(map(len, plain[row.doc_id]))
        assert (row.n_groups, row.n_links) == (len(groups), len(links))
        assert row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if written else "")
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == most[link[1]] for link in links)


def test_documents_equal_plain_alignment(spark, plain_tokens):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").collect()}
    check(jobs.align_document_tokens(spark, data_dir("sf0.001")).collect(), texts, plain_tokens)


@pytest.mark.parametrize("frequent_pairs", [1, 40, 500_000])
def test_odd_texts_equal_plain_alignment(spark, plain_tokens, frequent_pairs):
    """Also where most pairs are too rare to be broadcast."""
    rows = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(TEXTS)], "doc_id long, text string, count_sum string")
    aligned = align_texts(rows, *jobs.two_tokenizers()).selectExpr(
        "*", "aligned.*", "if(aligned.groups = '', '', sha2(aligned.groups, 256)) AS groups_sha256"
    )
    got = score_links(aligned, frequent_pairs=frequent_pairs).collect()
    assert [len(r.groups) > 0 for r in sorted(got)][:8] == [False, False, True, True, True, True, False, True]
    check(got, dict(enumerate(TEXTS)), plain_tokens)


def test_texts_aligned_together_equal_texts_aligned_alone():
    aligner = Aligner(*jobs.two_tokenizers())
    texts = [t or "" for t in TEXTS]
    together = aligner(texts).to_pylist()
    assert together == [row for text in texts for row in aligner([text]).to_pylist()]
    assert aligner([]).num_rows == 0


def test_groups_end_where_both_sides_end():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = (np.unique(np.append(rng.integers(1, 200, rng.integers(1, 90)), 200)) for _ in range(2))
        last = last_tokens(a, b)
        ends = np.concatenate([a, b])
        common = np.intersect1d(a, b)
        assert (ends[last] == common[np.searchsorted(common, ends)]).all()


def test_no_documents(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert score_links(align_texts(rows, *jobs.two_tokenizers()).selectExpr("doc_id", "aligned.pairs")).collect() == []
