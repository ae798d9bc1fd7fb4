import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import jobs, language, maxent_lm, quality


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


def test_language_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    got = jobs.identify_language(spark, sf001).join(docs, "doc_id").where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in got) > 0.98 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_language_mixtures_and_odd_rows(spark, odd_docs, no_docs):
    texts = {"aa": "lorem abab dolor baba ", "bb": "xyzzy qwrt zzyx trwq ", "cc": "mnop nomp ponm "}
    docs = spark.createDataFrame([(i, t * 30, n) for i, (n, t) in enumerate(texts.items())], "doc_id long, text string, lang string")
    model = language.learn(docs)
    name, score, shares = model.mixture(texts["aa"] * 30 + texts["bb"] * 10)
    assert name == "aa" and set(shares) == {"aa", "bb"} and abs(shares["aa"] - 0.75) < 0.05 and 0.7 < score < 0.8
    assert model.mixture(texts["cc"])[0] == "cc"
    got = {r.doc_id: r for r in language.identify(odd_docs, model).collect()}
    assert len(got) == odd_docs.count()
    assert [got[i].lang_pred for i in (-6, -3, 0, 3)] == ["und"] * 4 and got[-6].score == 0
    nothing = language.learn(no_docs)
    assert language.identify(odd_docs, nothing).where("lang_pred != 'und'").count() == 0


def test_quality_keeps_good_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    got = jobs.select_quality(spark, sf001).join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {r.quality: r.kept for r in got}
    assert kept[1] > 0.99 and kept[0] < 0.05


def test_quality_on_labels_that_were_not_learned_from(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    docs = jobs.documents(spark, sf001).join(labels, "doc_id")
    got = quality.resample(docs, (F.col("quality") == 1) & (F.col("doc_id") % 2 == 0)).join(labels, "doc_id").where("doc_id % 2 = 1")
    kept = {r.quality: r.kept for r in got.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.1


def test_quality_drops_random_letters_in_sentence_form(spark):
    # made-up texts: the same sentence shapes, of words or of letters at random
    chance = random.Random(1)
    known = ["".join(chance.choices("aeioulmnrst", k=5)) for _ in range(60)]
    noise = lambda: "".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=5))
    sentence = lambda word: " ".join(word() for _ in range(8)).capitalize() + "."
    rows = [(i, " ".join(sentence(noise if i % 5 == 0 else lambda: chance.choice(known)) for _ in range(40)), i % 5 > 0 and i % 2 == 0)
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    kept = {r.doc_id for r in quality.resample(docs, F.col("good")).where("kept").collect()}
    assert sum(i % 5 > 0 for i in kept) > 0.95 * 240 and sum(i % 5 == 0 for i in kept) < 0.05 * 60


def test_quality_on_odd_rows_and_a_given_size(spark, odd_docs, no_docs):
    got = quality.resample(odd_docs, F.col("doc_id") > 10, keep=5).collect()
    assert len(got) == odd_docs.count() and sum(r.kept for r in got) == 5
    assert not any(r.kept for r in got if r.doc_id in (-6, -3))
    assert quality.resample(no_docs, F.lit(True)).count() == 0


def test_kth_largest(spark):
    values = [((i * 7919) % 1000) ** 3 / 7 for i in range(1000)] + [5.0] * 50
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 17, 500, 1020, 1050):
        assert quality.kth_largest(df, "v", k, bins=10) == sorted(values, reverse=True)[k - 1]


def check_scores(docs, got, learned):
    texts = {r.doc_id: words(r.text) for r in docs.collect()}
    counts = Counter(w for i, t in texts.items() if learned(i) for w in t)
    n, v = sum(counts.values()), len(counts)
    assert len(got) == len(texts)
    for r in got:
        t = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in counts for w in t), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t), rel_tol=1e-9)
        assert r.score < 0


def test_language_model(spark, sf001, odd_docs, no_docs):
    import zlib
    got = jobs.score_language_model(spark, sf001).collect()
    check_scores(jobs.documents(spark, sf001), got, lambda i: zlib.crc32(str(i).encode()) % 7 != 2)
    held_out = [r for r in got if r.held_out]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)
    check_scores(odd_docs, maxent_lm.score_texts(odd_docs, F.col("doc_id") > 3).collect(), lambda i: i > 3)
    assert maxent_lm.score_texts(no_docs, F.lit(True)).count() == 0


def test_language_model_knows_which_words_follow_each_other(spark):
    # made-up texts: all four colours are as frequent as each other and end alike
    pairs = [("tall", "bluxed"), ("small", "graxed"), ("tall", "bluxed"), ("small", "graxed")]
    texts = [" ".join(pairs[(i + j * j) % 4][k] for j in range(20) for k in (0, 1)) for i in range(40)]
    asked = ["tall bluxed small graxed", "tall graxed small bluxed"]
    docs = spark.createDataFrame(list(enumerate(texts + asked)), "doc_id long, text string")
    got = {r.doc_id: r for r in maxent_lm.score_texts(docs, F.col("doc_id") < 40).collect()}
    assert math.isclose(got[40].base_score, got[41].base_score)
    assert got[40].score > got[41].score + 1


def test_language_model_sums_to_one(spark):
    # made-up texts; an end token closes each, so all continuations of "a b" are one word or none
    learned = ["a b c", "a b", "b c a b", "", "c", "a b c c a"]
    vocabulary = np.array([xxhash.xxh64_intdigest(w) for w in (b"\n", b"a", b"b", b"c")], np.uint64)
    number = {"\n": 0, "a": 1, "b": 2, "c": 3}
    texts = [[number[w] for w in t.split()] + [0] for t in learned]
    asked = [[1, 2, w] + [0] * (w > 0) for w in range(4)]
    codes, lengths = np.concatenate(texts + asked).astype(np.uint32), np.array([len(t) for t in texts + asked])
    inside = np.repeat(np.arange(len(lengths)) < len(texts), lengths)
    keys = np.concatenate(list(maxent_lm.gram_keys(vocabulary, codes, lengths)))
    different, place = np.unique(keys, return_inverse=True)
    seen = np.bincount(place, np.concatenate([inside, np.zeros(4), inside, inside]), len(different))
    times = np.bincount(codes[inside], minlength=4)
    block = pa.table({"words": [vocabulary.view(np.int64)], "learned": [[True] * 6 + [False] * 4], "lengths": [lengths.astype(np.int64).tobytes()],
                      "codes": [maxent_lm.planes(codes)], "classes": [np.zeros(4, np.int32)]})
    totals = pa.table({"part": [0, 1], "seen": [maxent_lm.planes(seen, 8), maxent_lm.planes(times[np.argsort(vocabulary)], 8)]})
    sizes = np.zeros((2, maxent_lm.CLASSES))
    sizes[:, 0] = times.sum(), 4
    found = maxent_lm.Evidence(block, totals, sizes, np.ones((maxent_lm.CLASSES ** 2, maxent_lm.CLASSES)))
    p, _ = found.mix(np.full((3, maxent_lm.SIZES), 0.3))
    unknown = 0.7 ** 3 / (times.sum() + 5)
    assert math.isclose(p[found.starts[6:] + 2].sum() + unknown, 1)
    assert math.isclose(p[found.starts[6:] + 1][0], p[found.starts[6:] + 1][3])


def test_language_model_ranks_and_shares():
    random = np.random.default_rng(2)
    keys = random.integers(0, 1 << maxent_lm.GRAM_BITS - 2, 500).astype(np.uint64)[random.integers(0, 500, 2000)]
    different, want = np.unique(keys, return_inverse=True)
    for kind in range(3):
        rank, n = maxent_lm.ranks(keys | np.uint64(kind << maxent_lm.GRAM_BITS - 2))
        assert n == len(different) and (rank == want).all()
    # of 4000 tokens, three in ten come from the first distribution
    first, second = np.array([0.7, 0.2, 0.1, 0.0]), np.array([0.1, 0.2, 0.3, 0.4])
    tokens = np.repeat(np.arange(4), np.rint(4000 * (0.3 * first + 0.7 * second)).astype(int))
    share, n = maxent_lm.fit_shares(np.full(len(tokens), 5), first[tokens], second[tokens], rounds=200)
    assert n[5] == len(tokens) and abs(share[5] - 0.3) < 0.02


def test_class_model_is_a_distribution():
    model = maxent_lm.ClassModel(np.arange(maxent_lm.CLASSES))
    model.pair += np.random.default_rng(1).normal(size=model.pair.shape)
    assert np.allclose(np.exp(model.log_p(np.arange(4096))).sum(axis=1), 1)


def test_pipeline(spark, sf0001):
    docs = jobs.documents(spark, sf0001)
    packed = corpus_pipeline.run(spark, sf0001)
    kept = packed.select("doc_id").distinct()
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    assert kept.join(docs, "doc_id", "left_anti").count() == 0
    assert kept.join(labels.where("quality = 0"), "doc_id").count() <= 2
    assert kept.count() > 0.6 * docs.count()


def test_pipeline_keeps_mixtures_and_unlabelled_documents(spark):
    # made-up texts in three languages, and one that mixes them
    texts = {"aa": "lorem abab dolor baba ", "bb": "xyzzy qwrt zzyx trwq ", "cc": "mnop nomp ponm "}
    rows = [(i, t * 30, n) for i, (n, t) in enumerate(texts.items())]
    rows += [(3, texts["aa"] * 12 + texts["bb"] * 10 + texts["cc"] * 13, None), (4, "12 34", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    ids = lambda df: sorted(r.doc_id for r in df.collect())
    assert ids(corpus_pipeline.known_language(spark, docs, "")) == [0, 1, 2, 3]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert ids(corpus_pipeline.known_language(spark, unlabelled, "")) == [0, 1, 2, 3, 4]


def test_pipeline_decides_by_row(spark, sf0001):
    # made-up ids: one document without, and one that comes three times
    docs = jobs.documents(spark, sf0001).join(spark.read.parquet(f"{sf0001}/labels.parquet").where("quality = 1").select("doc_id"), "doc_id")
    one, other = docs.orderBy("doc_id").limit(2).collect()
    odd = spark.createDataFrame([{**one.asDict(), "doc_id": None}] + [other.asDict()] * 3, docs.schema)
    for stage in (corpus_pipeline.known_language, corpus_pipeline.no_near_duplicates):
        odd = stage(spark, odd, sf0001)
        assert odd.where("doc_id is null").count() == 1
    assert odd.count() == 2
