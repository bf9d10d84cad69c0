"""Corpus operators against brute force, round trips and hand-worked cases, odd rows included."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedlens.llm import language_id, license_scan, line_dedup, quality_rules, sentence_pieces, simhash_dedup
from feedlens.llm import source_mix, token_counts, topk_search, toxicity
from feedlens.llm.components import connected_components

DOC = "doc_id long, text string, lang string, source string"


def words(n: int, seed: int, first: str = "") -> str:
    pick = random.Random(seed)
    return first + " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: null columns, empty and blank texts, a repeated row, a long text, clashing extra columns."""
    long = "\n".join(words(40, n) for n in range(500))
    rows = [
        (1, None, None, None), (2, "", "en", "a"), (3, " \t\n ", "en", "a"), (4, words(60, 4), "en", "b"), (4, words(60, 4), "en", "b"),
        (5, long, "de", "b"), (6, "the same line", None, "b"), (7, long, "de", None), (8, "x\x00y 日本 😀", "en", "c"),
    ]
    docs = spark.createDataFrame(rows, DOC)
    return docs.withColumns({c: F.lit("own") for c in ("size", "key", "row", "measures", "fingerprint", "hash", "doc", "line", "copies")})


def test_top_k_equals_brute_force_with_ties_and_odd_vectors(spark):
    random_ = np.random.default_rng(3)
    points = random_.integers(-3, 4, (700, 5)).astype(float)
    rows = [(n, p.tolist()) for n, p in enumerate(points)]
    extra = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0]), (902, [float("nan")] * 5), (903, [float("inf")] * 5), (3, rows[3][1])]
    table = spark.createDataFrame(rows + extra, "id long, vector array<double>")
    found = topk_search.top_k(table, F.col("id") % 50 == 0, k=5).collect()
    expected = []
    for q in range(0, 700, 50):
        best = sorted((-float(points[q] @ p), n) for n, p in enumerate(points) if n != q)[:5]
        expected += [(q, rank, n, -s) for rank, (s, n) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
    assert topk_search.top_k(table.limit(0), F.lit(True)).count() == 0


def test_top_k_over_many_shards_and_lengths(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "SHARD_ROWS", 60)
    monkeypatch.setattr(topk_search, "LEAF_ROWS", 7)
    random_ = np.random.default_rng(8)
    # Few vectors have three numbers, so most shards hold none of them.
    points = {n: random_.integers(-9, 10, 3 if n % 100 == 0 else 4).astype(float) for n in range(900)}
    table = spark.createDataFrame([(n, p.tolist()) for n, p in points.items()], "id long, vector array<double>")
    found = topk_search.top_k(table, F.col("id") % 20 == 0, k=10).collect()
    expected = []
    for q in range(0, 900, 20):
        others = ((-float(points[q] @ p), n) for n, p in points.items() if n != q and len(p) == len(points[q]))
        expected += [(q, rank, n, -s) for rank, (s, n) in enumerate(sorted(others)[:10], 1)]
    assert sorted(map(tuple, found)) == expected


def test_ball_tree_search_prunes_by_the_shared_score():
    random_ = np.random.default_rng(5)
    points, queries = random_.normal(size=(1000, 4)), random_.normal(size=(20, 4))
    everything = np.sort(queries @ points.T, axis=1)[:, ::-1]
    tree = topk_search.BallTree.load(topk_search.ball_tree(points, np.arange(1000)).dump())
    who, ids, scores = topk_search.search_tree(tree, queries, np.arange(20) + 5000, everything[:, 2], 5)
    assert np.allclose((queries[who] * points[ids]).sum(axis=1), scores)
    assert all(np.allclose(scores[who == q][:3], everything[q, :3]) for q in range(20))


def test_mix_meets_targets_and_reruns_agree(spark, odd_docs):
    rows = [(n, words(random.Random(n).randint(5, 60), n), "en", "abc"[min(2, n % 7)]) for n in range(2000)]
    docs = spark.createDataFrame(rows, DOC)
    mixed = source_mix.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    size = {s: sum(r["size"] for r in mixed if r["source"] == s) for s in "abc"}
    taken = {s: sum(r["size"] * r["copies"] for r in mixed if r["source"] == s) for s in "abc"}
    # a and b are too small for their weights 5 and 2, so they stop at three times their size.
    total = sum(size.values())
    goal = {"a": min(3 * size["a"], total * 5 / 8)}
    left = total - goal["a"]
    goal["b"] = min(3 * size["b"], left * 2 / 3)
    goal["c"] = left - goal["b"]
    assert all(abs(taken[s] - goal[s]) <= 60 for s in "abc")
    assert {r["copies"] for r in mixed} <= {0, 1, 2, 3}
    again = source_mix.mix_sources(docs).select("doc_id", "copies").collect()
    assert sorted(map(tuple, again)) == sorted((r["doc_id"], r["copies"]) for r in mixed)
    assert source_mix.mix_sources(odd_docs).count() == odd_docs.count()
    assert source_mix.mix_sources(odd_docs.limit(0)).count() == 0


def test_line_dedup_deletes_shared_passages_from_the_later_document(spark, odd_docs):
    a, b, c = (words(30, n) for n in (1, 2, 3))
    rows = [
        (1, f"{a}\nyes\n{b}\n{words(30, 9)}"), (2, f"own start\n{a}\nyes\n{b}\nown end"), (3, f"{b}\n{a}"), (4, f"{c}\nyes"), (5, "yes\nno"),
    ]
    cut = {r["doc_id"]: r["text"] for r in line_dedup.delete_repeated_blocks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert cut == {1: rows[0][1], 2: "own start\nown end", 3: "", 4: rows[3][1], 5: "yes\nno"}
    odd = line_dedup.delete_repeated_blocks(odd_docs)
    assert odd.columns[: len(odd_docs.columns)] == odd_docs.columns
    kept = {r["doc_id"]: r["text"] for r in odd.collect()}
    assert odd.count() == odd_docs.count() and kept[1] is None and kept[7] == "" and len(kept[5]) > 100_000
    assert line_dedup.delete_repeated_blocks(odd_docs.limit(0)).count() == 0


def test_line_dedup_finds_passages_that_earlier_documents_hold_more_often_or_in_part(spark):
    notice = "\n".join(words(8, n) for n in range(20, 24))
    a, b, c, d = (words(8, n) for n in range(30, 34))
    own = [words(30, n) for n in range(40, 48)]
    rows = [
        (1, f"{notice}\n{own[0]}\n{notice}"), (2, f"{own[1]}\n{notice}"), (3, f"{notice}\n{own[2]}\n{notice}\n{notice}"),
        # The first holder has these lines in another order, the second as the third has them.
        (4, f"{c}\n{own[3]}\n{b}\n{own[4]}\n{a}"), (5, f"{a}\n{b}\n{c}\n{own[5]}"), (6, f"{own[6]}\n{a}\n{b}\n{c}"),
        (7, f"{a}\n{d}\n{b}\n{own[7]}"),
    ]
    cut = {r["doc_id"]: r["text"] for r in line_dedup.delete_repeated_blocks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert cut == dict(rows) | {2: own[1], 3: own[2], 6: own[6]}


def test_line_dedup_equals_a_search_through_all_earlier_documents(spark):
    pick = random.Random(12)
    lines = [words(n, n) for n in (3, 5, 6, 8, 9, 12, 14, 21)]
    docs = {n: [pick.choice(lines) if pick.random() < 0.7 else words(6, 1000 * n + k) for k in range(pick.randint(1, 9))] for n in range(60)}
    # The first document holds one line, the second another, and the third both: no common passage is long enough.
    docs |= {100: [words(12, 71)], 101: [words(12, 72)], 102: [words(12, 71), words(12, 72)]}
    # Made up: a line that one document repeats thousands of times.
    docs |= {103: ["-"] * 3000, **{n: [words(30, n), "-"] for n in range(104, 130)}}
    table = spark.createDataFrame([(n, "\n".join(d)) for n, d in docs.items()], "doc_id long, text string")
    found = {r["doc_id"]: r["text"].split("\n") if r["text"] else [] for r in line_dedup.delete_repeated_blocks(table).collect()}
    for n, doc in docs.items():
        earlier = [docs[m] for m in docs if m < n]
        must = set()
        for a, b in ((a, b) for a in range(len(doc)) for b in range(a + 1, len(doc) + 1) if len(doc) < 100):
            run = doc[a:b]
            if len(" ".join(run).split()) >= 20 and any(run == other[k : k + b - a] for other in earlier for k in range(len(other))):
                must |= set(range(a, b))
        kept, gone = Counter(found[n]), Counter(doc) - Counter(found[n])
        assert all(kept[line] <= sum(doc[k] == line for k in range(len(doc)) if k not in must) for line in kept), n
        # A stretch that lost lines on its way counts too, but all of it comes from earlier documents.
        assert all(any(line in other for other in earlier) for line in gone), n
    assert found[102] == docs[102] and found[110] == docs[110]


def test_a_block_counts_per_earlier_document_and_wherever_it_moved():
    count = {n: 12 for n in range(9)}
    align = line_dedup.aligned_lines
    assert align({(0, 4)}, count) == set()
    assert align({(0, 4), (1, 5)}, count) == {0, 1}
    # Lines 0 and 1 adjoin here but not there; 3 and 4 have moved before them.
    assert align({(0, 4), (1, 7), (3, 1), (4, 2)}, count) == {0, 1, 3, 4}
    # Crossing lines are no common passage.
    assert align({(0, 4), (1, 2)}, count) == set()


def test_shortest_passages_cover_every_shared_run():
    pick = random.Random(1)
    for _ in range(200):
        counts = [pick.randint(1, 12) for _ in range(12)]
        shared = [{"line": n, "check": 0, "words": w, "places": [{"nth": n, "at": n}]} for n, w in enumerate(counts)]
        spans = [(a, b) for _, a, b in line_dedup.shortest_passages(shared, 20)]
        assert all(sum(counts[a : b + 1]) >= 20 for a, b in spans)
        for a in range(12):
            for b in range(a, 12):
                covered = {n for x, y in spans if a <= x and y <= b for n in range(x, y + 1)}
                assert covered == (set(range(a, b + 1)) if sum(counts[a : b + 1]) >= 20 else set())


def test_rising_chain_is_the_longest():
    assert line_dedup.rising_chain([(0, 5), (1, 1), (2, 2), (3, 0), (4, 3)]) == [(1, 1), (2, 2), (4, 3)]


def test_section_tokens_add_up_to_the_whole_document(spark, odd_docs):
    ranks = token_counts.read_ranks()
    encoding, _ = token_counts._encoding(ranks)
    for rule in token_counts.RULES:
        found = token_counts.count_tokens(odd_docs.where("doc_id <> 4"), ranks, fields=("source", "text"), rule=rule)
        totals = {r[0]: r[1] for r in found.groupBy("doc_id").sum("n_tokens").collect()}
        for row in odd_docs.where("doc_id not in (1, 4)").collect():
            whole = "\n".join(x for x in (row["source"], row["text"]) if x is not None)
            assert totals[row["doc_id"]] == len(encoding.encode_ordinary(whole))
        assert 1 not in totals
    # Bytes 2 to 4 of a token that spans 0 to 5 lie in the middle section.
    owners = [token_counts.owners(np.array([5]), np.array([5]), np.array([1, 4, 9]), rule)[0] for rule in token_counts.RULES]
    assert owners == [0, 2, 1]


def test_pieces_equal_the_model_library_and_decode_back(spark, odd_docs):
    from sentencepiece import SentencePieceProcessor

    model = sentence_pieces.read_model()
    library = SentencePieceProcessor(model_proto=model)
    pick = random.Random(1)
    texts = ["".join(pick.choices("the in er  aàé\n.,;12{}ABCß日本😀", k=pick.randint(0, 50))) for _ in range(2000)]
    assert sentence_pieces.encode_texts(texts, sentence_pieces.PieceModel(model)).to_pylist() == library.encode(texts)
    pieces = sentence_pieces.encode_documents(odd_docs, model=model)
    back = pieces.withColumn("back", sentence_pieces.decoded(spark, "pieces", model))
    assert back.where(~F.col("back").eqNullSafe(F.col("text"))).count() == 0


def test_simhash_groups_equal_brute_force(spark, odd_docs):
    base = words(300, 1).split()
    rows = []
    for n in range(400):
        text = list(base) if n % 2 else words(40, n).split()
        for k in range(n % 5):
            text[random.Random(n * 7 + k).randrange(len(text))] = f"w{n}{k}"
        rows.append((n, " ".join(text)))
    found = {r[0]: r for r in simhash_dedup.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = {n: simhash_dedup.fingerprint(t) for n, t in rows}
    group = {n: n for n in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    assert {n: r["group"] for n, r in found.items()} == group
    assert len(set(group.values())) < 400
    odd = simhash_dedup.simhash_groups(odd_docs)
    assert odd.where("doc_id in (1, 2, 3) and fingerprint = 0 and `group` = 1").count() == 3
    assert odd.count() == odd_docs.count() and simhash_dedup.simhash_groups(odd_docs.limit(0)).count() == 0


def test_only_bits_that_differ_among_likely_neighbours_are_flipped(spark):
    low, spread, other = 0b111, 1 << 40 | 1 << 33 | 1 << 20, 0x0F0F0F0F00000000
    prints = spark.createDataFrame([(p,) for p in (0, low, spread, other, other ^ 0b11111)], "fingerprint long")
    found = {tuple(r) for r in simhash_dedup._possible_neighbours(prints).collect()}
    assert found == {(0, low | spread), (low, low), (spread, spread)}
    links = {frozenset(r) for r in simhash_dedup.fingerprint_links(prints).collect()}
    assert links == {frozenset((0, low)), frozenset((0, spread))}


def test_fingerprints_are_shuffled_once_to_find_likely_neighbours(spark):
    prints = spark.range(100).select(F.col("id").alias("fingerprint"))
    plan = simhash_dedup._possible_neighbours(prints)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(n#") == 1 and "Join" not in plan


def test_fingerprint_bits_follow_the_shingle_hashes(spark):
    text = "Ä One two\tTHREE four  five two three four"
    parts = re.sub("[A-Z]+", lambda m: m[0].lower(), text).split()
    shingles = [(" ".join(parts[n : n + 3]),) for n in range(len(parts) - 2)]
    hashes = [r[0] for r in spark.createDataFrame(shingles, "s string").select(F.xxhash64("s")).collect()]
    bits = [sum((h >> b) & 1 for h in hashes) * 2 > len(hashes) for b in range(64)]
    assert simhash_dedup.fingerprint(text) == sum(1 << b for b in range(64) if bits[b])


def test_components_of_chains_and_stars(spark):
    edges = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 140)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(41)} | {n: 100 for n in range(100, 140)}


def test_quality_measures_equal_plain_python(spark, odd_docs):
    texts = ["a b c a b c a b", "one two three four", "x\nx\n \ny", "a a a a a", "# b * c|d", " "]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in table.withColumn("measures", quality_rules.text_measures(F.col("text"))).collect():
        own, m = row["text"].split(), row["measures"]
        windows = [tuple(own[n : n + 3]) for n in range(len(own) - 2)]
        covered = {n + k for n, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (m["n_words"], m["word_chars"], m["n_repeat_words"]) == (len(own), sum(map(len, own)), len(covered))
    kept = quality_rules.apply_quality_rules(odd_docs, rules=quality_rules.BASE_RULES)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [4, 4, 5, 7]


def test_clean_prose_of_other_languages_passes_the_quality_rules(spark):
    finnish = (
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto, ja heidän on "
        "toimittava toisiaan kohtaan veljeyden hengessä. Jokainen on oikeutettu kaikkiin tässä julistuksessa esitettyihin oikeuksiin ja "
        "vapauksiin ilman minkäänlaista rotuun, väriin, sukupuoleen, kieleen, uskontoon, poliittiseen tai muuhun mielipiteeseen, kansalliseen "
        "tai yhteiskunnalliseen alkuperään, omaisuuteen, syntyperään tai muuhun tekijään perustuvaa erotusta."
    )
    russian = (
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и должны поступать в "
        "отношении друг друга в духе братства. Каждый человек должен обладать всеми правами и всеми свободами, провозглашенными настоящей "
        "Декларацией, без какого бы то ни было различия, как-то в отношении расы, цвета кожи, пола, языка, религии, политических или иных "
        "убеждений, национального или социального происхождения, имущественного, сословного или иного положения."
    )
    rows = [(1, finnish), (2, russian), (3, words(60, 1))]
    kept = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_pipeline_keeps_one_row_of_each_group_whatever_the_ids(spark):
    copied, other, third = (words(60, n) for n in (1, 2, 3))
    rows = [(None, copied), (None, other), (5, copied), (5, third), (3, copied), (3, copied)]
    docs = spark.createDataFrame([(n, t, "en", "a") for n, t in rows], DOC)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(3, copied), (5, third), (None, other)} and kept.count() == 3


def test_pipeline_mixes_rows_that_share_an_id_on_their_own(spark):
    rows = [(1, words(10, 0), "en", "a"), (None, words(10, 1), "en", "a")]
    rows += [(n if n % 2 else None, words(10, n + 2), "en", "b") for n in range(60)]
    mixed = corpus_pipeline.mix_to_weights(spark, spark.createDataFrame(rows, DOC), "").collect()
    times = Counter(map(tuple, mixed))
    # Source a is too small for its weight, so it is taken three times; b fills up with the rest, 56 of its 60 rows.
    assert [times[r] for r in rows[:2]] == [3, 3]
    assert sorted(times[r] for r in rows[2:]) == [0] * 4 + [1] * 56


def test_licenses_are_found_by_their_key_phrase(spark, odd_docs):
    rows = [
        (1, "Released under the MIT License."), (2, "the mit license is under review"), (3, None), (4, ""),
        (5, "CC BY-NC and cc by nc; GNU General Public License, version 3"),
    ]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    places = {r["doc_id"]: {(m["label"], tuple(m["places"])) for m in r["matches"]} for r in found.collect()}
    assert places == {1: {("mit", (1,))}, 2: set(), 3: set(), 4: set(), 5: {("cc-by-nc", (0, 4)), ("gpl-3", (7,))}}
    assert license_scan.scan_licenses(odd_docs).count() == odd_docs.count()
    assert license_scan.scan_licenses(odd_docs.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark, sf0001, odd_docs):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = language_id.document_languages(spark, sf0001).join(docs, "doc_id").where("held_out and length(text) > 100")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9
    assert language_id.fit_languages(odd_docs.limit(0)) is None
    unknown = odd_docs.select(language_id.predicted_language(spark, "text", None)["language"]).distinct().collect()
    assert [r[0] for r in unknown] == ["und"]


def test_toxic_texts_score_high(spark, odd_docs):
    rows = [(n, words(60, n) + (" you idiot, you are worthless!" if n % 4 == 0 else "")) for n in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(700)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labels).where("doc_id >= 700").collect()}
    assert all((s >= 0.3) == (n % 4 == 0) and 0 <= s <= 1 for n, s in scores.items())
    blank = toxicity.score_toxicity(odd_docs, labels.limit(0))
    assert blank.where("score = 0").count() == odd_docs.count()


def test_toxicity_with_few_labels_scores_every_document(spark, odd_docs):
    labels = spark.createDataFrame([(n, n % 2) for n in range(2, 8)], "doc_id long, toxic int")
    for known in (labels.limit(0), labels.where("doc_id < 4"), labels.where("toxic = 1"), labels):
        scores = [r["score"] for r in toxicity.score_toxicity(odd_docs, known).collect()]
        assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)


def test_texts_without_a_letter_have_no_language(spark):
    docs = spark.createDataFrame([(n, "ein zwei drei" if n % 2 else "one two three", "de" if n % 2 else "en") for n in range(20)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs)
    texts = spark.createDataFrame([("½",), ("² 3 _",), ("",), (None,), ("zwei",)], "text string")
    found = texts.select(language_id.predicted_language(spark, "text", model)["language"]).collect()
    assert [r[0] for r in found] == ["und"] * 4 + ["de"]
