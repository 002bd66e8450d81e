"""Text operators against plain statements of what they do, on small rows made up for the tests."""

import hashlib
import os
import random
from collections import defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from farelake.llm import exact_dedup, forced_bpe, near_dedup, packing, sharding, spot_signatures, token_counts, warc
from farelake.llm.common import tokenizer_file
from farelake.llm.language_id import WORD, train_identifier
from farelake.llm.toxicity import Lexicon, train_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, kept string, digest string"
WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS)
EDITED = " ".join(["changed", *WORDS[1:]])
ODD = [
    (1, LONG), (2, LONG), (3, EDITED), (4, None), (5, ""), (6, " \n "), (7, "one"), (8, "Ünï 日本語 🙂 <|endoftext|>"),
    (9, "x" * 40_000), (9, "x" * 40_000), (None, "no id"), (10, "the cat of the old house is on the big red roof"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "s", "k", "d") for i, t in ODD], SCHEMA)


def test_near_duplicates_share_a_component(docs):
    rows = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect() if r.doc_id}
    assert [rows[i].component_id for i in (1, 2, 3, 4, 5, 7)] == [1, 1, 1, 4, 5, 7]
    assert [rows[i].kept for i in (1, 2, 3)] == [True, False, False]
    assert [rows[i].n_shingles for i in (1, 4, 6, 7)] == [396, 0, 0, 1]


def test_near_duplicates_of_one_original_meet_through_it(spark):
    """Copies with different edits are alike to the original, though not to each other."""
    rng = random.Random(3)
    rows = [(0, LONG)] + [(i, " ".join(w if rng.random() > 0.016 else f"e{i}" for w in WORDS)) for i in range(1, 60)]
    sets = {i: set(near_dedup.shingles(t.encode()).tolist()) for i, t in rows}
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    near = {i for i, s in sets.items() if 100 * len(s & sets[0]) >= 85 * len(s | sets[0])}
    assert len(near) > 20 and near <= {r.doc_id for r in found.filter("component_id = 0").collect()}


def test_near_duplicates_around_a_shared_passage(spark):
    """All texts share a passage that leaves them just under the limit; pairs of them share more."""
    texts = []
    for k in range(120):
        passage, own = WORDS[:364], [f"p{k}x{i}" for i in range(36)]
        texts += [passage + own, passage + own[:12] + [f"q{k}x{i}" for i in range(24)]] if k < 40 else [passage + own]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    sets = [set(near_dedup.shingles(t.encode()).tolist()) for _, t in rows]
    alike = [[100 * len(a & b) / len(a | b) for b in sets] for a in sets]
    assert all((alike[i][j] >= 85) == (i // 2 == j // 2 and j < 80) for i in range(160) for j in range(i))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 if i < 80 else i for i in range(160)}


def test_corpus_keeps_one_of_texts_that_are_four_fifths_alike(spark):
    rows = [(1, LONG), (2, " ".join(WORDS[:360] + [f"e{i}" for i in range(40)])), (3, " ".join(WORDS[:300]))]
    a, b = (set(near_dedup.shingles(t.encode()).tolist()) for _, t in rows[:2])
    assert 0.8 <= len(a & b) / len(a | b) < 0.85
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]


@pytest.mark.parametrize("hashed", [F.xxhash64, lambda text: F.lit(7).cast("long"), lambda text: F.length(text).cast("long") * -(2**40)])
def test_exact_copies(docs, hashed):
    """The second hash is the same for all texts, the third for texts of equal length."""
    rows = exact_dedup.mark_copies(docs, 2, hashed).collect()
    groups = defaultdict(list)
    for i, text in ODD:
        groups[text or ""].append(i)
    want = []
    for i, text in ODD:
        ids = [x for x in groups[text or ""] if x is not None]
        keep = max(ids, default=None)
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        want.append((i, keep, len(groups[text or ""]), i == keep, digest))
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, want))


def test_directory_splits_only_overfull_buckets(spark):
    starts = [0, 1, 2, 3, 4, 5, 6, 7, 8 << 4, 12 << 4]  # first eight bits of the hashes
    hashes = spark.createDataFrame([((s << 56) - (s >> 7 << 64), 9 if s == 7 else 1) for s in starts], "hash long, rows long")
    table, depth = exact_dedup.directory(hashes, 2)
    assert depth == 7
    buckets = {r.slot: (r.bucket, r.pieces) for r in table.collect()}
    want = {k: (1 << 7 | k, 3 if k == 3 else 1) for k in range(4)} | {8 << 3: (0b110, 1), 12 << 3: (0b111, 1)}
    assert buckets == want


def test_token_ids_and_counts_equal_the_libraries(docs):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = sorted((r.ids_sha256, r.decoded_sha256) for r in forced_bpe.encode_documents(docs, path).collect())
    ids = [library.encode(t or "", add_special_tokens=False).ids for _, t in ODD]
    decoded = [library.decode(i, skip_special_tokens=False) for i in ids]
    want = [(hashlib.sha256(forced_bpe.pack(i)), hashlib.sha256(d.encode())) for i, d in zip(ids, decoded, strict=True)]
    assert got == sorted((a.hexdigest(), b.hexdigest()) for a, b in want)

    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    counted = token_counts.count_tokens(docs, path, 100).collect()
    assert sorted(r.n_tokens for r in counted) == sorted(len(model.encode(t or "")) for _, t in ODD)


def test_words_beside_special_strings_are_lower_cased():
    with open(tokenizer_file("word_bpe_49k.json"), "rb") as file:
        bpe = forced_bpe.ForcedBoundaryBPE(file.read())
    for text in ("Hello World, <|endoftext|> Again", "if A <| B. THEN Stop", "Hello"):
        assert bpe.encode(text.encode()) == forced_bpe.pack(bpe.library.encode(text, add_special_tokens=False).ids)


def test_spliced_chunks_count_as_the_whole_text():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        counter = token_counts.TokenCounter(file.read(), chunk=60, overlap=6)
    rng = random.Random(5)
    texts = ["".join(rng.choice("  abcde\n.é日🙂") for _ in range(500)) for _ in range(100)] + ["a" * 700, " " * 300]
    assert [counter.count(t) for t in texts] == [len(counter.library.encode(t)) for t in texts]


def test_packing_equals_plain_best_fit_decreasing():
    rng = random.Random(2)
    for _ in range(200):
        capacity = rng.choice([1, 5, 16, 64])
        lengths = [rng.randint(1, capacity) for _ in range(rng.choice([0, 1, 60]))]
        rules = packing.plan_packing({n: lengths.count(n) for n in lengths}, capacity)
        room = []
        for n in sorted(lengths, reverse=True):
            fitting = [r for r in room if r >= n]
            left = min(fitting, default=capacity)
            if fitting:
                room.remove(left)
            room.append(left - n)
        held = defaultdict(int)
        for n in set(lengths):
            own = [r for r in rules if r[0] == n]
            for k in range(lengths.count(n)):
                _, first, sequence, each, _ = next(r for r in reversed(own) if r[1] <= k)
                held[sequence + (k - first) // each] += n
        assert sorted(capacity - v for v in held.values()) == sorted(room)


def test_packed_sequences_have_no_gaps(docs):
    rows = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=64).collect()
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id] and r.offset + r.length <= 64
        ends[r.sequence_id] += r.length
    assert sum(r.piece == 0 for r in rows) == len(ODD)


def test_curve_visits_every_cell_once_by_single_steps(spark):
    levels = [F.shiftright("id", 2 * k).bitwiseAND(3).cast("int") for k in range(3)]
    cells = spark.range(64).select(*levels, sharding.hilbert_index(levels, bits=2).alias("at")).collect()
    path = sorted(cells, key=lambda r: r["at"])
    assert [r["at"] for r in path] == list(range(64))
    assert all(sum(abs(x - y) for x, y in zip(a[:3], b[:3], strict=True)) == 1 for a, b in zip(path, path[1:], strict=False))


def test_shards_are_even_and_gapless(docs):
    slots = defaultdict(list)
    for r in sharding.assign_shards(docs, ["lang", "source"], 5).collect():
        slots[r.shard].append(r.slot)
    assert {len(s) for s in slots.values()} == {2, 3}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_strings_with_a_common_start_get_their_own_levels(spark):
    rng = random.Random(9)
    values = [f"https://example.org/{rng.choice('aaaaabcdéz')}{rng.randrange(40)}" for _ in range(900)] + [None] * 100
    table = spark.createDataFrame([(v,) for v in values], "source string").repartition(7)
    steps = [i / 16 for i in range(1, 16)]
    ordered = sorted(v or "" for v in values)
    assert sharding.string_cuts(table, "source", steps) == [ordered[-int(-share * 1000 // 1) - 1] for share in steps]
    docs = table.withColumn("doc_id", F.monotonically_increasing_id()).withColumn("text", F.lit("same"))
    assert sharding.assign_shards(docs, ["source"], 4).select("cell").distinct().count() >= 14


def test_fingerprints_follow_the_text(docs):
    rows = [r for r in spot_signatures.compare_edits(docs).collect() if r.doc_id]
    by_id = {r.doc_id: r for r in rows}
    assert by_id[1].fingerprint == by_id[2].fingerprint != by_id[3].fingerprint
    assert by_id[2].near_next == 1.0  # the next document by falling id has the same text
    assert all(0 <= r.near_edited <= 1 for r in rows)
    text, after = ODD[11][1], ODD[8][1]
    edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
    assert by_id[10].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_spots_are_chains_behind_anchors(spark):
    run = " the" * 3_000  # a run of anchors, however long, is one gap
    texts = ["On the red,fox of 12 hills sat", f"on{run} red fox{run} hills{run} sat", "on red fox"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(spot_signatures.spots(F.col("text")).alias("s")).collect()
    chains = [(" red fox hills",), (" fox hills sat",)]
    want = [r[0] for r in spark.createDataFrame(chains, "chain string").select(F.hash("chain")).collect()]
    assert [r.s for r in rows] == [want[:1], want[:1], []]


def test_outlines_rule_out_no_similar_sets(spark):
    rng = random.Random(8)
    sets = [[rng.randrange(-(2**31), 2**31) for _ in range(n)] for n in (1, 9, 45, 300) for _ in range(5)]
    rows = [(i, s[rng.randrange(len(s) // 9 + 1) :] + [rng.randrange(2**31)] * (i % 2)) for i in range(400) for s in [sets[i % 20]]]
    table = spark.createDataFrame(rows, "node int, spots array<int>").withColumn("n", F.size("spots"))
    table = table.select("*", *map(spot_signatures.outline, range(spot_signatures.OUTLINES)))
    left = table.alias("a").join(table.alias("b"), F.expr(spot_signatures.may_be_alike("a", "b", 80))).select("a.node", "b.node").collect()
    kept, full = {tuple(r) for r in left}, [set(s) for _, s in rows]
    near = {(i, j) for i, a in enumerate(full) for j, b in enumerate(full) if 100 * len(a & b) >= 80 * len(a | b)}
    assert len(near) > 1_000 and near <= kept and len(kept) < 3 * len(near)


def test_alike_sets_meet_at_their_first_common_spot_and_few_others(spark):
    sets = {1: list(range(100)), 2: list(range(90)), 3: [*range(10), *range(200, 290)], 4: [*range(-10, 0), *range(90)]}
    rows = [(node, len(spots), place, spot) for node, spots in sets.items() for place, spot in enumerate(spots)]
    posted = spark.createDataFrame(rows, "node int, n int, place int, spot int")
    meet = F.expr(f"a.node < b.node AND {spot_signatures.may_meet_first('a', 'b', 80)}")
    met = posted.alias("a").join(posted.alias("b"), "spot").filter(meet).select("a.node", "b.node", "spot").collect()
    first = {pair: min(spot for *nodes, spot in met if tuple(nodes) == pair) for pair in {(a, b) for a, b, _ in met}}
    assert {(1, 2), (1, 4), (2, 4)} <= first.keys() and set(first.values()) == {0}
    assert max(spot for *_, spot in met) < 15


def test_pages_return_whole_from_archives(spark, scratch):
    html = ["<p>ä</p>" * 50, "<p>ä</p>" * 50, None, "", "other"]
    pages = spark.createDataFrame([(i, f"http://x/{i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    archives = warc.write_archives(pages, os.path.join(scratch, "warc"))
    rows = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert [r.problem for r in rows.values()] == [None] * 5
    assert [rows[i].refers_to for i in range(5)] == [None, 0, None, 2, None]
    assert bytes(rows[0].payload).decode() == html[0] and rows[1].payload_bytes == 450


def test_damaged_records_are_reported():
    good = warc.record(1, "http://x", b"abc", None, "2000-01-01T00:00:00Z")
    assert warc.parse_record(good)[-1] is None
    for bad in (good[:-5], good.replace(b"abc", b"abd"), b"", good.replace(b"WARC/1.1", b"HTTP/1.1")):
        assert warc.parse_record(bad)[-1]


def test_letters_are_no_numbers():
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    assert "".join(WORD.findall(every)) == "".join(filter(str.isalpha, every))


def test_language_of_texts_without_letters(spark):
    texts = ["½ ② ² 12 ٣", "", None, "the house and the garden"]
    rows = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = rows.select("doc_id", train_identifier(rows)(F.col("text")).alias("found")).orderBy("doc_id").collect()
    assert [r.found.lang_pred for r in found] == ["und", "und", "und", "en"]


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    makers = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ber"]}
    rows = [(k, " ".join("".join(rng.choices(makers[k], k=3)) for _ in range(30))) for k in makers for _ in range(40)]
    train = spark.createDataFrame(rows[::2], "lang string, text string")
    test = spark.createDataFrame([*rows[1::2], (None, "12 !"), (None, None)], "lang string, text string")
    found = test.select("lang", train_identifier(train)(F.col("text")).alias("f")).select("lang", "f.*").collect()
    assert all(r.lang_pred == (r.lang or "und") and r.accepted for r in found)


def test_language_models_hold_every_letter_sequence(spark):
    rng = random.Random(6)
    # Random characters, made up for the test.
    words = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(30)) for _ in range(11_000)]
    train = spark.createDataFrame([("zz", " ".join(words[i::20])) for i in range(20)], "lang string, text string")
    models, _ = train_identifier(train).shipped.value
    padded = ["\x02" * 3 + w + "\x03" for w in words]
    assert len(models.tables[4][0]) == len({p[i : i + 4] for p in padded for i in range(len(p) - 3)}) > 300_000


def test_misspelled_and_quoted_terms():
    lexicon = Lexicon({"stupid": 5.0, "clown": 4.0})
    assert lexicon.find("stupid") == (5.0, True) and lexicon.find("stuupid") == (5.0, False)
    assert lexicon.find("stupod") == (5.0, False) and lexicon.find("studied") is None
    assert lexicon.features('he said "stupid clown"')[0] < lexicon.features("what a stupid clown")[0]


def test_toxicity_learns_from_labels(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(WORDS, k=40)) + (" awfulword" if i % 4 == 0 else "")) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.filter("doc_id < 120").select("doc_id", F.when(F.col("doc_id") % 4 == 0, 1).otherwise(0).alias("toxic"))
    scores = docs.select("doc_id", train_toxicity(docs, labels)(F.col("text")).alias("s")).collect()
    assert all((r.s >= 0.5) == (r.doc_id % 4 == 0) for r in scores)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = tokenizer_file("word_bpe_49k.json")
    results = [
        near_dedup.near_duplicates(none), exact_dedup.mark_copies(none), packing.pack_documents(none, path),
        sharding.assign_shards(none, ["lang"], 4), spot_signatures.compare_edits(none), forced_bpe.encode_documents(none, path),
        none.select(train_identifier(none)(F.col("text"))),
        none.select(train_toxicity(none, none.select("doc_id", F.lit(1).alias("toxic")))(F.col("text"))),
        warc.archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_similar_documents_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    nouns = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrt"]
    texts = [[f"the {rng.choice(nouns)} {rng.choice(nouns)} {rng.choice(nouns)}" for _ in range(n)] for n in (9, 20, 40, 60)]
    rows = []
    for k in range(80):
        base = list(rng.choice(texts))
        for _ in range(rng.randint(0, 6)):
            base[rng.randrange(len(base))] = f"the {rng.choice(nouns)} {rng.choice(nouns)} {rng.choice(nouns)}"
        rows.append((k + 1, " ".join(base)))
    rows += [(90, rows[0][1]), (91, None), (92, ""), (93, "no spots here"), (94, "no spots here"), (94, rows[5][1]), (None, "alone")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = table.select("doc_id", spot_signatures.spots(F.coalesce("text", F.lit(""))).alias("s"), "text").collect()
    sets = [(r.doc_id, frozenset(r.s) or frozenset([r.text or ""])) for r in found]

    distinct = {s for i, s in sets if i is not None}
    near = {s: {o for o in distinct if o != s and 100 * len(s & o) >= 80 * len(s | o)} for s in distinct}
    want = []
    for i, own in sets:
        reached, open_ = {own}, [own]
        while open_:
            fresh = near.get(open_.pop(), set()) - reached
            reached |= fresh
            open_ += fresh
        group = min((j for j, s in sets if j is not None and s in reached), default=None)
        want.append((i, group))
    assert 20 < sum(bool(near.get(s)) for _, s in sets) < len(want)
    got = spot_signatures.similar_documents(table).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    compared = spot_signatures.compare_edits(table).select("doc_id", "group_id").collect()
    assert sorted(map(str, map(tuple, compared))) == sorted(map(str, want))
    assert spot_signatures.similar_documents(table.limit(0)).count() == 0
