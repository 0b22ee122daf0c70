"""Corpus operators against brute-force versions, round trips and held-out labels, on small rows made up here."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from billframe.llm import jaccard, language_id, mixing, neighbours, pieces, quality_classifier, quality_rules, sharding, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, shard int"
SYLLABLES = ["ka", "lo", "mi", "ter", "un", "gra", "pes", "ol", "vin", "dar", "é", "ßu"]


def prose(seed: int, words: int) -> str:
    """Invented prose."""
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) + r.choice(["", "", "", ",", ".\n"]) for _ in range(words))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = prose(1, 120)
    near = base.split(" ")
    near[60] = "changed"
    far = base.split(" ")
    far[10:110:9] = ["other"] * len(far[10:110:9])
    return [
        base, base, " ".join(near), " ".join(far), base.upper(), None, "", " \t\n ", "one", "one two three", "ONE two\tthree",
        "a b c d e", "same line\nsame line\n\nsame line", "x | y | z # $ <>", "12 34 !?", prose(2, 20_000), "中文 文字 🙂", "w" * 70_000, *(prose(i, 60) for i in range(10, 30)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx", None if i % 7 == 0 else f"s{i % 3}", 0, -1, -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_rule_measures_equal_brute_force(docs, texts, nothing):
    got = {r.doc_id: r for r in quality_rules.rule_ledger(docs).collect()}
    for i, text in enumerate(texts):
        words = words_of(text)
        triples = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
    assert quality_rules.rule_ledger(nothing).count() == 0


def test_rules_hold_for_all_scripts():
    # Made up for this test: words drawn from an alphabet, with one acronym in Latin letters.
    def article(alphabet: str, length: int, between: str, words: int = 300) -> str:
        r = random.Random(0)
        return "NATO " + between.join("".join(r.choices(alphabet, k=length)) for _ in range(words))

    russian, greek, arabic = "абвгдежзиклмнопрст", "αβγδεζηθικλμνξοπρσ", "ابتثجحخدذرزسشصضطظع"
    chinese, japanese, thai = "的一是不了人我在有他这中大来上国", "あいうえおかきくけこ漢字カタカナ", "กขคงจฉชซญดตถทธนบปผ"
    clean = [article(x, 6, " ") for x in (russian, greek, arabic)] + [article(x, 40, y) for x in (chinese, japanese, thai) for y in (" ", "2024", "")]
    bad = [article(russian.upper(), 6, " "), article("abcdefghi", 40, " "), article("abcdefghi", 40, "中"), article(chinese, 2, "", 30), article(chinese, 2, "#")]
    bits = quality_rules.failure_bits(quality_rules.measure_texts(pa.array(clean + bad)))
    rules = quality_rules.STANDARD.rules
    failed = [{name for place, name in enumerate(quality_rules.RULES) if b >> place & 1 and name in rules} for b in bits]
    told = ["capitals", "word_length", "word_length", "few_words", "symbols"]
    assert failed == [set()] * len(clean) + [{f"{name}_any_script"} for name in told]


def test_verdicts_equal_brute_force(spark, docs, texts, tmp_path):
    # Made up for this test: texts without spaces between words, alone and among other words.
    more = ["的一是不了人" * 60, "กขคงจฉ " * 60, "的一是 " * 30 + prose(8, 40), "WORD " * 60, " ".join(f"w{i} x y" for i in range(40)), "a b c " * 40]
    spark.createDataFrame(list(enumerate(texts + more)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in quality_rules.judge_documents(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts + more):
        words = words_of(text)
        triples = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (got[i].n_words, got[i].n_repeat_words, got[i].base_failed) == (len(words), len(repeated), failed)
        assert not (failed and got[i].kept)
    assert not got[len(texts)].kept and got[len(texts) + 2].kept and got[0].kept


def test_ablation_counts_documents_that_one_rule_alone_rejects(spark):
    few, capitals = 1 << list(quality_rules.RULES).index("few_words"), 1 << list(quality_rules.RULES).index("capitals")
    ledger = spark.createDataFrame([(0,), (few,), (few | capitals,), (capitals,), (capitals,)], "failed long")
    got = {r.rule: (r.n_failed, r.n_failed_alone) for r in quality_rules.ablation(ledger, quality_rules.SPACED).collect()}
    assert got["few_words"] == (2, 1) and got["capitals"] == (3, 2) and got["symbols"] == (0, 0)


def test_kept_documents_keep_all_columns(docs):
    kept = quality_rules.keep_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {0, 1, 2, 3}


def components(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    sets = []
    for text in texts:
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    root = list(range(len(texts)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 75 * len(a | b)]
    for _ in texts:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("region_points", [2048, 3])
def test_near_duplicates_equal_brute_force(spark, texts, nothing, region_points):
    edited = []
    for i in range(25):
        words = prose(99, 80).split(" ")
        for place in random.Random(i).sample(range(80), i % 4):
            words[place] = f"edit{i}"
        edited.append(" ".join(words))
    every = texts + edited
    rows = spark.createDataFrame(list(enumerate(every)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(rows, region_points=region_points).collect()}
    assert got == components(every)
    assert jaccard.near_duplicates(nothing).count() == 0


def test_rows_with_missing_or_repeated_ids_count_each(spark):
    rows = [(1, prose(1, 60), "s"), (1, prose(1, 60), "s"), (None, prose(2, 60), "s"), (None, prose(3, 60), "s"), (None, prose(1, 60), "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert Counter(map(tuple, jaccard.keep_one_of_each(docs).collect())) == Counter(rows[1:4])
    # The only source is used one and a half times: every row once, and some a second time.
    mixed = Counter(map(tuple, mixing.mix_documents(docs).collect()))
    assert mixed.total() == sum(r.repeats for r in mixing.plan_mix(docs).collect())
    assert all(n <= mixed[row] <= 2 * n for row, n in Counter(rows).items())


def test_components_follow_long_chains(spark):
    chain = list(range(40))
    random.Random(0).shuffle(chain)
    links = spark.createDataFrame([*zip(chain, chain[1:]), (100, 101), (101, 101)], "a long, b long")
    got = {r.node: r.component for r in jaccard.connected_components(links).collect()}
    assert got == {i: 0 for i in range(40)} | {100: 100, 101: 100}


def test_token_counts_equal_the_library_and_fill_the_cache(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), str(tmp_path / "cache")
    tokenizer = Tokenizer.from_file(path)
    rows = docs.unionByName(docs.limit(1).withColumns({"doc_id": F.lit(900).cast("long"), "text": F.lit("a <|endoftext|>  b\n\n c")}))
    want = {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False)) for r in rows.collect()}
    for _ in range(2):
        got = token_counts.count_tokens(rows, path, cache)
        assert {r.doc_id: r.n_tokens for r in got.collect()} == want
    assert token_counts.read_cache(spark, cache).count() == len({r.text or "" for r in rows.collect()})


def test_mix_meets_its_budgets(docs, nothing):
    plan = mixing.plan_mix(docs)
    rows = plan.join(docs.select("doc_id", "source"), "doc_id").collect()
    assert sorted(map(tuple, plan.collect())) == sorted(map(tuple, mixing.plan_mix(docs).collect()))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        left = own[0].target - sum(r.taken for r in own)
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 2 * own[0].source_size
        assert 0 <= left + 1e-6 and all(r.size > left for r in own if 0 < r.size and r.taken < r.size)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.repeats for r in rows)
    assert mixing.plan_mix(nothing).count() == 0


def test_mix_fills_what_a_long_document_leaves_over(spark):
    # One document in each source is long, and stands at the edge of the budget in some of them.
    rows = spark.range(24 * 6001).select(F.col("id").alias("doc_id"), (F.col("id") % 24).cast("string").alias("source"))
    docs = rows.withColumn("text", F.expr("repeat('w ', if(doc_id < 24, 34000, 30))"))
    plan = mixing.plan_mix(docs).join(rows, "doc_id")
    for r in plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert -1e-6 <= r.target - r.taken < 30


def test_mix_ranges_stay_small_where_quality_is_low(spark):
    n = 40_000
    key = -F.log((F.col("id") + 0.5) / n) / F.when(F.col("id") % 10 == 0, 1.0).otherwise(1 / 11)
    sizes = [r["count"] for r in spark.range(n).groupBy(mixing.key_range(key, F.lit(n))).count().collect()]
    assert max(sizes) <= 2_000


def test_shards_are_even_and_keep_equal_texts_together(docs, nothing):
    rows = sharding.assign_shards(docs, 4).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == docs.count() and by_id[0].shard == by_id[1].shard
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert sharding.assign_shards(nothing).count() == 0
    assert dict(sharding.least_loaded([("a", 5), ("b", 4), ("c", 3), ("d", 2)], 2)) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_neighbours_are_found_and_ranked(spark):
    draw = np.random.default_rng(0)
    vectors = draw.standard_normal((600, 16))
    vectors[7] = vectors[40] = vectors[41]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (1080, [1.0])]
    got = neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=5)
    found = got.toPandas().groupby("query_id")
    vectors, hits = vectors.astype(np.float32).astype(float), 0
    assert set(found.groups) == set(range(0, 600, 20))
    for query, own in found:
        products = vectors @ vectors[query]
        products[query] = -np.inf
        own = own.sort_values("rank")
        assert list(own["rank"]) == [1, 2, 3, 4, 5] and np.allclose(own["score"], products[own["vec_id"]])
        hits += len(set(own["vec_id"]) & set(np.lexsort((np.arange(600), -products))[:5]))
    assert hits >= 0.9 * 5 * 30
    assert neighbours.nearest(spark.createDataFrame(odd, "vec_id long, embedding array<float>").where("vec_id < 1080"), F.lit(True)).count() == 0


@pytest.mark.parametrize("kind", ["clustered", "unequal lengths"])
def test_neighbours_are_found_among_uneven_vectors(spark, kind):
    draw = np.random.default_rng(0)
    vectors = draw.standard_normal((10_000, 64)) / 8
    if kind == "clustered":
        centres = draw.standard_normal((100, 64)) / 8
        vectors[::2] = centres[draw.integers(0, 100, 5000)] + 0.3 * vectors[::2]
        vectors = draw.permutation(vectors / np.linalg.norm(vectors, axis=1)[:, None])
    else:
        vectors *= draw.lognormal(0, 0.3, 10_000)[:, None]
    rows = spark.createDataFrame(pa.table({"vec_id": np.arange(10_000), "embedding": list(vectors)}))
    found = neighbours.nearest(rows, F.col("vec_id") % 50 == 0).toPandas().groupby("query_id")["vec_id"].agg(set)
    products = vectors[::50] @ vectors.T
    products[np.arange(200), np.arange(0, 10_000, 50)] = -np.inf
    hits = sum(len(found[50 * i] & set(best)) for i, best in enumerate(np.argsort(-products, axis=1)[:, :20]))
    assert hits >= 0.9 * 20 * 200


def test_piece_encoding_needs_little_memory_and_hands_results_on_in_small_parts():
    vocabulary = pieces.load_vocabulary(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    texts = pa.array([prose(i, 300) for i in range(1000)])
    tracemalloc.start()
    try:
        parts = [(len(ids), others.nbytes) for ids, _, others, _ in pieces._encode(vocabulary, texts, pieces.N_BEST)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(n for n, _ in parts) == len(texts)
    assert max(size for _, size in parts) < 8e6 and peak < 150e6


def test_piece_encoding_works_out_each_word_once(monkeypatch):
    vocabulary = pieces.Vocabulary(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    segment, met = vocabulary.segment, []

    def counted(data, borders):
        met.extend(data[a:b].tobytes() for a, b in zip(borders[:-1], borders[1:]))
        return segment(data, borders)

    monkeypatch.setattr(vocabulary, "segment", counted)
    texts = [prose(i % 7, 60) for i in range(20)]
    for text in texts:
        list(pieces._encode(vocabulary, pa.array([text]), 10))
    assert len(met) == len(set(met)) == len({word for text in texts for word in text.split(" ")})


def test_forgotten_words_are_encoded_as_before(monkeypatch):
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    texts = [prose(i % 5, 20 + i) + " banana  internationally" * (i % 3) for i in range(40)] + ["", "  ", "über 中🙂 ", "a" * 80]

    def encoded(vocabulary, n):
        return [[column.to_pylist() for column in part] for text in texts for part in pieces._encode(vocabulary, pa.array([text]), n)]

    want = {n: encoded(pieces.Vocabulary(path), n) for n in (1, 10)}
    monkeypatch.setattr(pieces, "_KNOWN", 100)
    monkeypatch.setattr(pieces, "_SEARCHED", 50)
    vocabulary = pieces.Vocabulary(path)
    for n in (1, 10):
        assert encoded(vocabulary, n) == want[n]
        assert len(vocabulary.words(n).encoded[-1]) < 300


def test_pieces_are_the_best_paths_and_decode_to_the_text(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = pieces.load_vocabulary(path)
    short = ["the  internation", "über\n\nz 中🙂", "a" * 80 + " b", " x ", "one", "  ", "<s>"]
    ids, scores, others, _ = (c.to_pylist() for c in next(pieces._encode(vocabulary, pa.array(short), 3)))
    for text, own, score, further in zip(short, ids, scores, others):
        assert own == vocabulary.model.encode(text) and pieces.decode_ids(vocabulary, own) == text
        paths = []
        for other in further:
            changed = list(own)
            for edit in reversed(other["edits"]):
                changed[edit["place"] : edit["place"] + edit["count"]] = edit["ids"]
            paths.append((other["score"], changed))
        best = vocabulary.best_paths(vocabulary.model.normalize(text).replace("▁", " ").encode(), 3)
        want = [s for s, found in best if list(found) != own][:2]
        assert np.allclose([s for s, _ in paths], want) and np.allclose([vocabulary.score_of[p].sum() for _, p in paths], want)
        assert np.isclose(score, vocabulary.score_of[own].sum())
    encoded = pieces.encode_documents(docs, path)
    assert {r.doc_id: r.text for r in pieces.decode_documents(encoded, path).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert encoded.where("restored").count() == len(texts)
    assert pieces.encode_documents(docs.limit(0), path).count() == 0


def test_each_text_comes_with_its_next_best_segmentations(spark, sf_small):
    rows = pieces.segment_documents(spark, sf_small).where("n_pieces > 20").limit(50).collect()
    assert rows and all(len(r.others) == pieces.N_BEST - 1 >= 9 for r in rows)
    for r in rows:
        scores = [o.score for o in r.others]
        assert scores == sorted(scores, reverse=True)
        assert len({str(o.edits) for o in r.others}) == len(scores)


@pytest.fixture(scope="module")
def labelled(spark, sf_mid):
    return spark.read.parquet(f"{sf_mid}/documents.parquet"), spark.read.parquet(f"{sf_mid}/labels.parquet")


def test_quality_model_on_held_out_labels(spark, sf_mid, labelled, nothing):
    rows = quality_classifier.score_quality(spark, sf_mid).where("held_out").join(labelled[1], "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    model = quality_classifier.train_quality_model(nothing, labelled[1].limit(0))
    assert quality_classifier.score_documents(nothing, model).count() == 0


def test_language_on_held_out_documents(spark, sf_mid, labelled, docs):
    rows = language_id.identify_languages(spark, sf_mid).where("held_out").join(labelled[0], "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.95
    got = {r.doc_id: r.lang_pred for r in language_id.predict_language(docs, language_id.train_language_model(labelled[0])).collect()}
    assert [got[i] for i in (5, 6, 7, 14)] == ["und"] * 4 and got[16] != "und"


def test_language_is_learnt_from_whole_texts():
    # Made up for this test: all texts of one language open with a long passage in another.
    def text(seed: int, alphabet: str, size: int) -> str:
        r = random.Random(seed)
        return " ".join("".join(r.choices(alphabet, k=5)) for _ in range(size // 6))

    one = [text(i, "abcdefghij", 8000) for i in range(60)]
    other = [text(1000 + i, "abcdefghij", 1900) + " " + text(2000 + i, "klmnopqrst", 6000) for i in range(60)]
    model = language_id.fit_kernel_ridge(["one"] * 40 + ["other"] * 40, one[:40] + other[:40])
    held_out = [x.encode() for x in one[40:] + other[40:]]
    scores = model.scores(np.frombuffer(b"".join(held_out), np.uint8), np.cumsum([0, *map(len, held_out)]))
    assert [model.languages[i] for i in scores.argmax(1)] == ["one"] * 20 + ["other"] * 20


def test_toxicity_on_held_out_labels_and_altered_insults(spark, sf_mid, labelled, docs):
    rows = toxicity.score_toxicity(spark, sf_mid).where("held_out").join(labelled[1], "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.9
    assert {r.score for r in toxicity.score_documents(docs, toxicity.fit_insults([], [])).collect()} == {0.0}
    # Made up for this test: an insult, also with signs between its letters.
    clean = [prose(i, 40) for i in range(200)]
    model = toxicity.fit_insults([0] * 200 + [1] * 40, clean + [prose(i, 20) + " blockhead " + prose(-i, 20) for i in range(1000, 1040)])
    from billframe.llm.words import text_chunks

    tests = pa.array(["you blockhead!", "you b.l.o.c.k.h.e.a.d", "b l o c k h e a d", prose(5000, 30), ""])
    scores = np.concatenate([model.score(t) for _, _, t in text_chunks(tests)])
    assert (scores[:3] >= 0.7).all() and (scores[3:] < 0.7).all()


@pytest.mark.parametrize("wrong", [0.01, 0.05, 0.1])
def test_toxicity_bears_wrong_labels(wrong):
    # Made up for this test: harmless words that serve as insults, and labels that are wrong at random.
    r = random.Random(1)
    insults = ["blockhead", "numbskull", "dunderpate"]

    def toxic(seed: int) -> str:
        return f"{prose(seed, 30)} {r.choice(insults)} {prose(-seed, 30)}"

    texts = [prose(i, 60) for i in range(1, 801)] + [toxic(i) for i in range(1001, 1121)]
    labels = [int(i >= 800) if r.random() >= wrong else int(i < 800) for i in range(920)]
    model = toxicity.fit_insults(labels, texts)
    from billframe.llm.words import text_chunks

    unseen = pa.array([toxic(i) for i in range(2001, 2101)] + [prose(i, 60) for i in range(3001, 3101)])
    scores = np.concatenate([model.score(t) for _, _, t in text_chunks(unseen)])
    assert (scores[:100] >= 0.7).mean() >= 0.95 and (scores[100:] < 0.7).mean() >= 0.95


def test_rows_survive_with_any_ids_and_column_names(spark, tmp_path):
    rows = [(i if i % 5 else None, prose(i % 7, 60), f"s{i % 2}", i, i, i, i, i) for i in range(14)]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _row int, Shard int, repeats int, _copy int, key int")
    kept = jaccard.keep_one_of_each(docs)
    assert kept.columns == docs.columns and len({r.text for r in kept.collect()}) == kept.count() == 7
    assert {tuple(r) for r in kept.collect()} <= set(rows)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= set(rows)
    assert mixed.count() == sum(r.repeats for r in mixing.plan_mix(docs).collect())
    assert sharding.write_shards(docs, f"{tmp_path}/shards", 3) == "shard_"
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/shards").select(*docs.columns).collect()), key=str) == sorted(rows, key=str)
