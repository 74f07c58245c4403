import os
import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillstar.llm import example_packing, ranked_search, token_alignment

# Made-up texts with what tokenizers may trip over.
HARD = ["<|endoftext|> and <s>", "  two  blanks \n\n\t tab end ", "▁ mark", "é漢字😀 don't 12345", "a" * 5000, "\x00\x7f~"]


def folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def babble(seed, n, words="ba be bi bo bu da de di do du".split()):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + rng.choice(("", "n", "s ", "St", ".")) for _ in range(n))


# Packing ------------------------------------------------------------------------

@pytest.mark.parametrize("limits", [example_packing.Limits(64, 4, 64), example_packing.Limits(64, 3, 20),
                                    example_packing.Limits(1, 1, 1)])
def test_every_token_is_packed_once_within_all_limits(limits):
    rng = random.Random(1)
    sizes = [rng.choice((1, 2, 5, 30, 63, 64, 65, 300)) for _ in range(200)]
    prompts = [rng.randint(0, size) for size in sizes]
    seen = Counter()
    for held in example_packing.pack(sizes, prompts, limits):
        tokens = sum(stop - start for _, start, stop in held)
        assert tokens == limits.tokens or tokens & tokens - 1 == 0
        assert tokens <= limits.tokens and len(held) <= limits.segments
        assert sum(k >= prompts[e] for e, start, stop in held for k in range(start, stop)) <= limits.loss_tokens
        seen.update((e, k) for e, start, stop in held for k in range(start, stop))
    assert seen == Counter((e, k) for e, size in enumerate(sizes) for k in range(size))


def test_examples_that_fit_stay_whole():
    sizes = [70, 30] * 50
    assert sum(map(len, example_packing.pack(sizes, [0] * 100, example_packing.Limits(100, 8, 100)))) == 100


def test_pieces_hold_the_tokenizers_ids(documents, odd_rows):
    tokenizer = Tokenizer.from_file(folder("byte_bpe_50k.json"))
    rows = [*odd_rows, *enumerate(HARD, 100), *[(k, babble(k, k)) for k in range(200, 260)]]
    found = example_packing.pack_examples(documents(rows), folder("byte_bpe_50k.tiktoken"), 1, {"<|endoftext|>": 50256})
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found.collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for key, text in {k: t for k, t in rows if k != 6}.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [i for _, part, _ in sorted(pieces[key]) for i in part] == ids and {p[2] for p in pieces[key]} == {len(ids)}
    for held in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(held)]
        assert [offset for offset, _ in sorted(held)] == ends[:-1] and ends[-1] <= 2048
    assert [start for start, *_ in pieces[6]].count(0) == 2
    assert example_packing.pack_examples(documents([]), folder("byte_bpe_50k.tiktoken"), 1).count() == 0


def test_prompts_bear_no_loss(spark):
    # Made-up questions and answers for the test.
    rows = spark.createDataFrame([(k, "why " * 50, "so " * 10) for k in range(40)], "doc_id long, asked string, text string")
    limits = example_packing.Limits(512, 64, 30)
    packed = example_packing.pack_examples(rows, folder("byte_bpe_50k.tiktoken"), 1, limits=limits, prompt="asked")
    starts = packed.withColumn("stop", F.expr("start + length")).collect()
    prompt = len(Tokenizer.from_file(folder("byte_bpe_50k.json")).encode("why " * 50).ids)
    loss = Counter()
    for r in starts:
        loss[r.sequence_id] += max(0, r.stop - max(r.start, prompt))
    assert max(loss.values()) <= 30 and sum(loss.values()) == sum(r.length for r in starts) - 40 * prompt


# Search -------------------------------------------------------------------------

def plain_ranking(rows, queries, places):
    def terms(text):
        return "".join(c.lower() if "A" <= c <= "Z" else c if c > "\x7f" or c.isalnum() else " " for c in text or "").split(" ")
    counted = [(doc_id, Counter(t for t in terms(text) if t)) for doc_id, text in rows]
    counted = [(doc_id, c) for doc_id, c in counted if c]
    n_all, words = len(counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for item_id, text in set(queries):
        ranked = []
        for doc_id, c in counted:
            m = 100 - 50 + 50 * c.total() * n_all // words
            score = sum(floor(1000 * log((2 * n_all + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                ranked.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, key[2], -key[0]) for rank, key in enumerate(sorted(ranked)[:places], 1)]
    return sorted(out)


def test_ranks_equal_scoring_every_document(documents, odd_rows, spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUCKET", 16)
    monkeypatch.setattr(ranked_search, "LONGEST", 20)
    monkeypatch.setattr(ranked_search, "QUERY_BLOCK", 8)
    rows = [*odd_rows, *[(k, babble(k % 150, 3 + k % 70)) for k in range(10, 400)], (500, "Rare-word_rare\x7f漢字 É")]
    queries = [(k, babble(1000 + k, 4 + k)) for k in range(20)] + [(1, babble(1001, 5)), (30, "RARE 漢字 é"), (31, None), (32, "?!")]
    items = spark.createDataFrame(queries, "item_id long, text string")
    found = ranked_search.rank_documents(documents(rows), items, 7).collect()
    assert sorted(map(tuple, found)) == plain_ranking(rows, queries, 7)
    assert ranked_search.rank_documents(documents([]), items).count() == 0
    assert ranked_search.rank_documents(documents(rows), items.limit(0)).count() == 0


# Alignment ----------------------------------------------------------------------

def plain_alignment(rows):
    a_side, b_side = Tokenizer.from_file(folder("byte_bpe_50k.json")), SentencePieceProcessor(model_file=folder("piece_bpe_32k.model"))
    a_side.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # the vocabulary writes other bytes as characters from 256 on
    byte_of = {chr(c): c for c in shown} | {chr(256 + k): c for k, c in enumerate(sorted(set(range(256)) - set(shown)))}
    aligned = []
    for doc_id, text in rows:
        spaced = " " + (text or "")
        a = [(k, len(bytes(byte_of[c] for c in a_side.id_to_token(k)))) for k in a_side.encode(spaced, add_special_tokens=False).ids]
        b = [(k, bytes([int(p[3:5], 16)]) if b_side.is_byte(k) else p.replace("▁", " ").encode())
             for k in b_side.encode(text or "") for p in [b_side.id_to_piece(k)]]
        groups, links = [], []
        if text and b"".join(p for _, p in b) == spaced.encode():
            spans_a = list(zip([k for k, _ in a], np.cumsum([0] + [n for _, n in a]).tolist(), np.cumsum([n for _, n in a]).tolist()))
            sizes = [len(p) for _, p in b]
            spans_b = list(zip([k for k, _ in b], np.cumsum([0] + sizes).tolist(), np.cumsum(sizes).tolist()))
            links = [(i, j) for i, x, y in spans_a for j, u, v in spans_b if x < v and u < y]
            ends, start = sorted({s[2] for s in spans_a} & {s[2] for s in spans_b}), 0
            for end in ends:
                groups.append("|".join(",".join(str(k) for k, x, _ in side if start <= x < end) for side in (spans_a, spans_b)))
                start = end
        else:
            a = b = []
        aligned.append((doc_id, len(a), len(b), groups, links))
    together = Counter(pair for *_, links in aligned for pair in set(links))
    most = defaultdict(int)
    for (i, _), n in together.items():
        most[i] = max(most[i], n)
    return [(doc_id, n_a, n_b, len(groups), len(links), sum(together[p] == most[p[0]] for p in links), sum(together[p] for p in links),
             sha256(";".join(groups).encode()).hexdigest() if groups else "") for doc_id, n_a, n_b, groups, links in aligned]


@pytest.mark.parametrize("run_links", [200, 1 << 23])
def test_alignment_equals_comparing_all_tokens(documents, odd_rows, monkeypatch, run_links):
    monkeypatch.setattr(token_alignment, "RUN_LINKS", run_links)
    monkeypatch.setattr(token_alignment, "BATCH_CHARS", 1000)
    rows = [(k, t and t[:2000]) for k, t in [*odd_rows, *enumerate(HARD, 100)]] + [(k, babble(k, k % 90)) for k in range(200, 300)]
    found = token_alignment.align_tokens(documents(rows), folder("byte_bpe_50k.tiktoken"), folder("piece_bpe_32k.model"))
    found = found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain_alignment(rows)))
    assert token_alignment.align_tokens(documents([]), folder("byte_bpe_50k.tiktoken"), folder("piece_bpe_32k.model")).count() == 0
