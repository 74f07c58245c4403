import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstar.llm import (decontamination, id_coder, kd_shards, near_duplicates, private_data, quality_votes,
                          site_lines, source_mix, toxicity, web_archives)
from tillstar.llm.components import connected_components

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "s", "ra", "to", "lim")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def changed(text, seed, n):
    """The text with ``n`` words replaced."""
    rng, words = random.Random(seed), text.split()
    for k in rng.sample(range(len(words)), n):
        words[k] = "changed"
    return " ".join(words)


# Token ids ---------------------------------------------------------------------

@pytest.mark.parametrize("ids", [[], [7], [0] * 9000, [65535] * 3, list(range(65536)) + [5] * 9000,
                                 np.random.default_rng(3).zipf(1.3, 30_000) % 65536])
def test_ids_survive_the_coder(ids):
    ids = np.array(ids, np.uint16)
    shares = id_coder.frequencies(ids)
    assert np.array_equal(id_coder.unpack(id_coder.pack(ids, shares), shares), ids)


def test_the_least_expected_proposal_keeps_a_part():
    # Random ids teach that one id of context says little, a long pattern that two say all; then the pattern breaks.
    noise = np.random.default_rng(1).integers(1000, 60000, 3000)
    ids = np.concatenate([noise, np.tile([1, 2, 1, 3], 800), [1, 2, 1, 2]]).astype(np.uint16)
    shares = id_coder.frequencies(ids)
    assert np.array_equal(id_coder.unpack(id_coder.pack(ids, shares), shares), ids)


def test_a_damaged_block_is_noticed():
    ids = np.arange(500, dtype=np.uint16)
    shares = id_coder.frequencies(ids)
    (n, checksum, coded), = id_coder.pack(ids, shares)
    with pytest.raises(ValueError, match="damaged"):
        id_coder.unpack([(n, checksum, coded[:100] + b"\0\0\0\0" + coded[104:])], shares)


def test_token_files_hold_what_the_tokenizer_gives(documents, odd_rows):
    import os

    from tokenizers import Tokenizer

    from tillstar.llm.token_files import read_token_files, write_token_files
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [*odd_rows, (8, "Don't #stop ### 12.5 <|endoftext|> É!")]
    found = sorted(tuple(r) for r in read_token_files(write_token_files(documents(rows), path, 2))
                   .select("start", "n_tokens", "ids_crc32").collect())
    expected, start = [], 0
    for _, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == expected


def test_each_distinct_word_is_encoded_once():
    import pyarrow as pa

    from tillstar.llm.token_files import _token_ids

    class Lengths:
        """Gives every word its length as its one id, and a word of five signs none."""
        seen = []

        def encode(self, words):
            self.seen += words.to_pylist()
            sizes = np.array([len(w) not in (0, 5) for w in self.seen], np.int64)
            return np.array([len(w) for w, size in zip(self.seen, sizes) if size], np.int64), sizes

    texts = pa.array(["a bb a", None, "", " bb\n\nccc ", "ddddd a", "a " * 3000])
    ids, sizes = _token_ids(texts, Lengths(), 9)
    assert ids.tolist() == [1, 2, 1, 9, 9, 9, 2, 3, 9, 1, 9, *[1] * 3000, 9]
    assert sizes.tolist() == [4, 1, 1, 3, 2, 3001]
    assert sorted(set(Lengths.seen) - {""}) == ["a", "bb", "ccc", "ddddd"]
    assert len(Lengths.seen) == len(set(Lengths.seen))


# Toxicity ----------------------------------------------------------------------

def test_noisy_or_learns_and_locates_offending_sentences(documents):
    # Made-up insults for the test.
    texts = [prose(k, 30) + ". " + ("you blorgface. " if k % 3 == 0 else "") + prose(k + 999, 20) + "." for k in range(300)]
    model = toxicity.fit(texts[:200], [int(k % 3 == 0) for k in range(200)])
    rows = toxicity.score(documents(list(enumerate(texts[200:], 200))), model).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 3 == 0) for r in rows)
    span, = next(r for r in rows if r.doc_id == 201).sentences
    assert "blorgface" in texts[201][span.start:span.end]


def test_toxicity_of_odd_rows(documents, odd_rows):
    model = toxicity.fit(["a", "b"], [0, 0])
    assert all(0 <= r.score <= 1 for r in toxicity.score(documents(odd_rows), model).collect())
    assert toxicity.score(documents([]), toxicity.fit([], [])).count() == 0


# Site lines --------------------------------------------------------------------

def test_lines_on_most_pages_of_a_site_are_dropped(spark):
    rows = [(k, f"https://A.example/{k}", f"<nav>Menu &amp; more</nav><p>page {k}<script>x</script>") for k in range(6)]
    rows += [(10, "https://b.example/", "<p>Menu &amp; more"), (11, None, "<p>x"), (12, "https://a.example/", None)]
    found = {r.page_id: r for r in site_lines.without_boilerplate(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0].text == "page 0" and found[0].n_dropped == 1 and found[0].host == "a.example"
    assert found[10].text == "Menu & more" and found[11].text == "x" and found[12].text == ""


# Personal data -----------------------------------------------------------------

def test_plain_patterns():
    # Made-up addresses and numbers for the test.
    text = "a.b@c.example, 10.0.0.256 10.0.0.1; 4111 1111 1111 1111 +1 (555) 010-0199 x@y"
    found = [(private_data.KINDS[k], text[a:b]) for a, b, k in private_data.base_spans(text)]
    assert found == [("email", "a.b@c.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 010-0199")]


def test_contexts_of_known_numbers_reveal_unknown_ones(documents):
    # Made-up phone numbers: only some have the country code that the plain pattern needs.
    rows = [(k, f"{prose(k, 9)} call me at +1 555 010 {1000 + k} {prose(-k, 9)}") for k in range(30)]
    rows += [(100, "call me at 5550109999 now"), (101, f"{prose(5, 5)} 5550108888"), (102, None), (103, "")]
    found = {r.doc_id: r.text for r in private_data.find_private_data(documents(rows)).collect()}
    assert found[100] == "phone:11:21" and found[101] == found[102] == found[103] == ""
    assert found[3].startswith("phone:") and "," not in found[3]


# Near duplicates ---------------------------------------------------------------

def exact_components(texts, width):
    sets = {}
    for k, text in texts.items():
        words = (text or "").encode().lower().split()
        n = min(width, len(words))
        sets[k] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()
    least = {k: k for k in sets}
    for _ in sets:
        before = dict(least)
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
        if before == least:
            return least
    return least


def test_groups_equal_brute_force(documents):
    base = prose(1, 120)
    texts = {k: changed(base, k, 1 + k % 8) for k in range(60)}
    texts |= {100 + k: prose(k + 50, 8 + k) for k in range(30)} | {200 + k: changed(prose(k + 50, 8 + k), 1, 1) for k in range(30)}
    texts |= {300: None, 301: "", 302: "word", 303: "WORD", 304: base}
    found = near_duplicates.near_duplicates(documents(list(texts.items())), shingle_words=2)
    assert {r.doc_id: r.component_id for r in found.collect()} == exact_components(texts, 2)


def test_close_pairs_among_many_similar_pages_are_candidates(documents, spark):
    rng = random.Random(1)
    pages = [[w for w in range(300) if rng.random() < 0.95] + [f"{k}x{n}" for n in range(80)] for k in range(300)]
    pages += [page[:-9] + [f"{k}y{n}" for n in range(9)] for k, page in enumerate(pages[:20])]
    rows = [(k, " ".join(map(str, page))) for k, page in enumerate(pages)]
    pairs = near_duplicates.exact_candidates(documents(rows).select("doc_id", "text"),
                                             spark.createDataFrame([], "id long, component_id long"), 1, 80)
    assert {(k, 300 + k) for k in range(20)} <= {tuple(r) for r in pairs.collect()}


def test_a_large_family_is_not_compared_with_each_text_just_outside(documents, spark):
    def replaced(words, seed, n):
        places = random.Random(seed).sample(range(150), n)
        return [f"{seed}x{k}" if k in places else word for k, word in enumerate(words)]

    base = [f"w{k}" for k in range(150)]
    texts = {k: replaced(base, k, 12) for k in range(300)} | {300 + k: replaced(base, 300 + k, 15) for k in range(20)}
    texts |= {400 + k: replaced(texts[300 + k], 400 + k, 3) for k in range(20)}
    found, families = (spark.createDataFrame([(k, 0) for k in ids], "id long, component_id long") for ids in (range(300), texts))
    pairs = near_duplicates.exact_candidates(documents([(k, " ".join(t)) for k, t in texts.items()]).select("doc_id", "text"),
                                             found, 1, 80, families)
    pairs = {tuple(r) for r in pairs.collect()}
    assert {(300 + k, 400 + k) for k in range(20)} <= pairs
    assert len(pairs) < 3000  # of 12,000 between the family and the others


def test_a_word_added_to_a_short_text_never_hides_its_copy(documents):
    rows = [(2 * k + longer, " ".join(f"w{k}x{n}" for n in range(5 + longer))) for k in range(300) for longer in (0, 1)]
    found = near_duplicates.near_duplicates(documents(rows), shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k - k % 2 for k in range(600)}


def test_later_rounds_compare_a_text_with_several_others(spark):
    rows = [(band, doc_id, doc_id) for band in range(1, 13) for doc_id in (0, band)]
    placed = spark.createDataFrame(rows, "band long, doc_id long, part long")
    first, later = ([r.a for r in near_duplicates._with_leader(placed, turn).collect() if r.b == 0] for turn in (0, 1))
    assert len(first) <= 1 and len(later) == len(set(later)) == 3


def test_near_duplicates_of_odd_rows(documents, odd_rows):
    found = near_duplicates.near_duplicates(documents(odd_rows)).collect()
    assert len(found) == len(odd_rows) and all(r.kept for r in found)
    assert near_duplicates.near_duplicates(documents([])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in connected_components(links, "a", "b").collect()} == {(k, 0) for k in range(41)}


# Web archives ------------------------------------------------------------------

def test_archives_round_trip(spark):
    rows = [(1, "http://a/ b\n", "<p>é"), (2, None, "<p>é"), (3, "http://c", None), (4, "http://c", ""), (5, "x", "long " * 99_999)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = web_archives.normalise(web_archives.write_archives(pages))
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in web_archives.read_archives(files).collect()}
    assert found == {1: (5, "revisit", 2), 2: (5, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None),
                     5: (499_995, "response", None)}
    assert web_archives.read_archives(web_archives.normalise(web_archives.write_archives(pages.limit(0)))).count() == 0


# Shards ------------------------------------------------------------------------

def dimensions():
    return [kd_shards.scaled(F.col("n_chars")), kd_shards.named(F.col("lang"))]


def test_shards_hold_nearly_equal_bytes_though_a_third_is_one_text(documents):
    rows = [(k, "the same text " * 9 if k % 3 == 0 else prose(k, 5 + k % 40)) for k in range(3000)]
    stored = kd_shards.placed(documents(rows), dimensions()).select("doc_id", "place").checkpoint()
    dealt = kd_shards.numbered(kd_shards.assign(stored, kd_shards.grow(stored, 7), 7))
    shards = dealt.groupBy("shard").agg(F.sum("place.size").alias("bytes"), F.count("*").alias("n"),
                                        F.min("slot").alias("first"), F.max("slot").alias("last"),
                                        F.countDistinct("slot").alias("slots")).collect()
    mean = sum(r.bytes for r in shards) / 7
    assert len(shards) == 7 and all(abs(r.bytes - mean) < 0.08 * mean for r in shards)
    assert all(r.first == 0 and r.last == r.n - 1 == r.slots - 1 for r in shards)


def test_shards_of_odd_rows(documents, odd_rows):
    assert kd_shards.shard_documents(documents(odd_rows), dimensions(), 1000).count() == len(odd_rows)
    assert kd_shards.shard_documents(documents([]), dimensions(), 1000).count() == 0


# Benchmark passages ------------------------------------------------------------

def test_passages_are_found_despite_substitutions(documents, spark):
    items = [(k, prose(1000 + k, 30)) for k in range(5)] + [(9, None), (8, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(1, f"{prose(1, 50)} {items[0][1]} {prose(2, 5)}"), (2, f"{prose(3, 9)} {changed(items[1][1], 4, 3)}"),
            (3, prose(4, 200)), (4, None), (5, ""), (6, items[2][1].upper()), (6, items[2][1].upper()), (7, "too short")]
    found = decontamination.find_passages(documents(rows), benchmark)
    assert sorted((r.doc_id, r.item_id, r.matched_words, r.start_word) for r in found.collect()) == [
        (1, 0, 30, 50), (2, 1, 27, 9), (6, 2, 30, 0), (6, 2, 30, 0), (7, 8, 2, 0)]
    clean = decontamination.without_benchmark(documents(rows), benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 5] and clean.columns == documents([]).columns


def test_regular_substitutions_and_short_items(documents, spark):
    item, short = prose(7, 24).split(), prose(8, 6)
    def every(n, first):
        return " ".join("other" if k % n == first else word for k, word in enumerate(item))
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, short), (3, " ")], "item_id long, text string")
    rows = [(n * 10 + first, f"{prose(n + first, 7)} {every(n, first)} end") for n in (3, 4) for first in range(n)]
    rows += [(50, f"start {short}"), (51, changed(short, 1, 1)), (52, None), (53, f"{prose(9, 30_000)} {short}")]
    found = decontamination.find_passages(documents(rows), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [
        (30, 1), (31, 1), (32, 1), (40, 1), (41, 1), (42, 1), (43, 1), (50, 2), (53, 2)]
    assert decontamination.find_passages(documents([]), benchmark).count() == 0
    assert decontamination.find_passages(documents(rows), benchmark.limit(0)).count() == 0


# Quality -----------------------------------------------------------------------

def test_quality_counts_and_verdicts(documents):
    passage = prose(5, 8)
    rows = [(k, prose(k, 60) + ". " + prose(-k, 9) + ".") for k in range(80)]
    rows += [(100 + k, " ".join(w + "###" for w in prose(k, 60).split())) for k in range(10)]
    rows += [(200, f"{passage} x {passage}"), (201, None), (202, "a b\na b\n\n"), (203, "")]
    measured = quality_votes.measure(documents(rows)).checkpoint()
    found = {r.doc_id: r.quality for r in quality_votes.judge(measured).collect()}
    assert all(found[k].kept for k in range(80)) and not any(found[100 + k].kept for k in range(10))
    assert found[200].n_repeat_words == 16 and found[200].base_failed
    assert (found[202].n_words, found[202].n_dup_lines, found[202].word_chars) == (4, 1, 4)
    assert found[201].n_words == found[203].n_words == 0 and not found[201].kept


# Mix ---------------------------------------------------------------------------

def test_mix_meets_its_targets(documents, spark):
    rows = [(k, prose(k, 5 + k % 90), ("big", "mid", "small", None)[min(k % 12, 3) if k % 12 else 0]) for k in range(2400)]
    drawn = source_mix.with_luck(documents(rows)).select("source", "mix").checkpoint()
    weights = spark.createDataFrame([("big", 1), ("mid", 9), ("small", 2), (None, 1)], "source string, weight int")
    goals, plan = source_mix.plan_mix(drawn, weights)
    taken = source_mix.take(drawn, plan)
    assert taken.agg(F.max("copies")).first()[0] <= 3
    words = {r[0]: r[1] for r in taken.groupBy("source").agg(F.sum(F.col("mix.size") * F.col("copies"))).collect()}
    for goal in goals.collect():
        assert goal.target <= 3 * goal.source_size + 1e-6
        assert abs(words[goal.source] - goal.target) <= 0.01 * goal.target + 5
    assert abs(sum(g.target for g in goals.collect()) - sum(len(r[1].split()) for r in rows)) < 1


def test_mix_of_odd_rows(documents, odd_rows, spark):
    weights = spark.createDataFrame([(None, 1)], "source string, weight int")
    assert source_mix.mix_sources(documents(odd_rows), weights).columns == documents([]).columns
    assert source_mix.mix_sources(documents(odd_rows), weights).count() == len(odd_rows)
    assert source_mix.mix_sources(documents([]), weights).count() == 0


# Pipeline ----------------------------------------------------------------------

def test_pipeline_stages_take_effect(documents, spark, scratch):
    import corpus_pipeline
    item = prose(77, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(k, prose(k, 60) + ".", "s") for k in range(40)]
    rows += [(100, changed(rows[0][1], 1, 1), "s"), (101, prose(3000, 40) + " " + item + ".", "s"), (102, "short", "s"), (103, None)]
    documents(rows).write.parquet(f"{scratch}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in found.collect()} == set(range(40))
    empty = documents([])
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, scratch)
    assert empty.count() == 0
