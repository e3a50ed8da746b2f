"""Token groups and links equal those of a plain walk over both token sequences."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from callscope.llm.bpe import byte_characters
from callscope.llm.jobs import ALIGNED, link_digests

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED]


def plain_groups(text):
    """(a ids, b ids) of each group, by the libraries' own encoders."""
    if not text:
        return []
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    a_ids = A.encode(f" {text}", add_special_tokens=False).ids
    b_ids = B.encode(text)
    a_spelled = [bytes(byte_of[c] for c in A.id_to_token(k)) for k in a_ids]
    b_spelled = [bytes([int(B.id_to_piece(k)[3:5], 16)]) if B.is_byte(k) else B.id_to_piece(k).replace("▁", " ").encode() for k in b_ids]
    if not b"".join(a_spelled) == b"".join(b_spelled) == f" {text}".encode():
        return []
    groups, i, j = [], 0, 0
    while i < len(a_ids):
        a, b, size = [a_ids[i]], [b_ids[j]], len(a_spelled[i]) - len(b_spelled[j])
        i, j = i + 1, j + 1
        while size:
            if size < 0:
                a.append(a_ids[i])
                size, i = size + len(a_spelled[i]), i + 1
            else:
                b.append(b_ids[j])
                size, j = size - len(b_spelled[j]), j + 1
        groups.append((a, b))
    return groups


A, B = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
A.encode_special_tokens = True


def test_equals_plain_walk(spark):
    rng = random.Random(1)
    parts = ["the", "Überstraße", "naïve", " ", "  ", "\n", "123456", "x" * 40, "漢字", "🙂", "<|endoftext|>", "<s>", "▁", "'s", "=-=", "don't", "señor", "\x00", "\r\n\t", "antidisestablishmentarianism"]
    texts = [None, "", " ", "a", "▁", "no " * 9000]
    texts += ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    texts += texts[6:12]
    ids = [None if k == 7 else k for k in range(len(texts))]
    rows = spark.createDataFrame([(i, t, k % 5) for k, (i, t) in enumerate(zip(ids, texts, strict=True))], "doc_id long, text string, block int")
    got = {r.doc_id: tuple(r)[1:] for r in link_digests(rows, *FILES).collect()}
    groups = [plain_groups(t) for t in texts]
    links = [[(a[-1], b[-1]) for a, b in own] for own in groups]
    counts = Counter(x for own in links for x in own)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    for i, own, linked in zip(ids, groups, links, strict=True):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        assert got[i] == (
            sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(linked), sum(counts[x] == best[x[1]] for x in linked),
            sum(counts[x] for x in linked), hashlib.sha256(written.encode()).hexdigest() if own else "",
        )
    assert len(got) == len(texts)


def test_empty_tables(spark):
    schema = "doc_id long, text string, block int"
    assert link_digests(spark.createDataFrame([], schema), *FILES).count() == 0
    assert tuple(link_digests(spark.createDataFrame([(1, None, 0)], schema), *FILES).first()) == (1, 0, 0, 0, 0, 0, 0, "")
