"""Text-corpus operators against brute force, exact round trips and the tokenizer library.

All texts are invented for these tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import packed, with_language
from encore.llm import fixity, jobs
from encore.llm.attention import distributions, forward, gradients, initial, log_probabilities
from encore.llm.bpe import Encoder, Vocabulary
from encore.llm.fingerprints import edited, fingerprint_documents
from encore.llm.language import held_out, identify, prototypes
from encore.llm.language_model import passages, read_texts, score_texts
from encore.llm.mixing import apply_mix, mix_sources
from encore.llm.order_minhash import signatures
from encore.llm.packing import pack_documents, place
from encore.llm.repeats import remove_repeats
from encore.llm.similar import _verify, one_of_each, similar_documents
from encore.llm.token_counts import Transducer, count_tokens
from encore.llm.topk import exact_top_k, quantized

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, n_tokens int"


def words(seed: int, n: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdeiou"), 4)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Ordinary texts and odd ones: missing, empty, repeated, very long, without spaces, with shared passages."""
    passage = " ".join(words(1, 60))
    near = words(2, 300)
    changed = [*near[:100], "altered", *near[101:]]
    return [
        None, "", "  \n", "word", "it's we'll <|endoftext|> 12é漢", passage, "start " + passage + " end", passage,
        " ".join(near), " ".join(changed), " ".join(words(3, 20_000)), "x" * 3000, "la " * 200, *(" ".join(words(i, 50)) for i in range(10, 20)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "fr", None][i % 3], ["a", "b", None][i % 3], len(t or ""), 1, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return jobs.tokenizer_json()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_tokenizers_agree_with_the_library(vocabulary, library, texts):
    rng = np.random.default_rng(4)
    odd = ["".join(rng.choice(list("'strevlmd  \n\t12é.,-漢A"), rng.integers(0, 40))) for _ in range(500)]
    given = [t or "" for t in texts] + odd
    expected = [library.encode(t, add_special_tokens=False).ids for t in given]
    assert Transducer(Vocabulary(vocabulary)).count(given).tolist() == [len(x) for x in expected]
    ids, starts = Encoder(Vocabulary(vocabulary)).encode(given)
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])] == expected


def test_token_counts(docs, vocabulary, library, texts):
    rows = {r.doc_id: r for r in count_tokens(docs, vocabulary).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((text or "").encode()), n, n > 512)


def test_packing_keeps_every_token(docs, vocabulary, library, texts):
    rows = pack_documents(docs, vocabulary).toPandas()
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = rows[rows.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length[1:] == 1024).all()
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own.itertuples())
    rows = rows.sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id").length.cumsum() - rows.length
    assert (rows.offset == before).all() and (rows.offset + rows.length).max() <= 1024


def test_the_last_stage_of_the_corpus_returns_whole_sequences(spark, docs, library, texts):
    rows = packed(spark, docs, "").toPandas().sort_values(["sequence_id", "offset"])
    found = {i: b"".join(own.sort_values("piece").ids) for i, own in rows.groupby("doc_id")}
    assert found == {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for i, t in enumerate(texts)}
    sequences = rows.groupby("sequence_id").ids.agg(b"".join)
    assert sequences.map(len).max() <= 4 * 1024 and sequences.map(len).sum() == 4 * rows.length.sum()


def test_packing_is_close_to_the_bound():
    lengths = np.random.default_rng(0).integers(1, 700, 5000)
    sequence, _ = place(lengths, 1024)
    assert sequence.max() + 1 <= 1.01 * math.ceil(lengths.sum() / 1024)


def test_repeats_match_brute_force(docs, texts):
    split = [WORD.findall(t or "") for t in texts]
    windows = Counter(tuple(w[k : k + 35]) for w in split for k in range(len(w) - 34))
    rows = {r.doc_id: r for r in remove_repeats(docs).select("doc_id", "_repeats.*").collect()}
    assert sum(r.n_removed for r in rows.values()) > 0
    for i, w in enumerate(split):
        covered = {k + j for k in range(len(w) - 34) if windows[tuple(w[k : k + 35])] > 1 for j in range(35)}
        assert rows[i].kept == " ".join(x for j, x in enumerate(w) if j not in covered)
        assert (rows[i].n_words, rows[i].n_removed) == (len(w), len(covered))


def test_near_duplicates_match_brute_force(docs, texts):
    grams = []
    for text in texts:
        w = WORD.findall(text or "")
        grams.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    rows = {r.doc_id: r for r in similar_documents(docs).collect()}
    for i, a in enumerate(grams):
        linked = [j for j, b in enumerate(grams) if i != j and a and len(a & b) >= 0.8 * len(a | b)]
        assert rows[i].n_links == len(linked)
        assert rows[i].class_id == min([i, *linked])
    kept = {r.doc_id for r in one_of_each(docs).collect()}
    assert kept == {i for i, r in rows.items() if r.class_id == i}


def test_near_duplicates_follow_chains(spark):
    """Each text is only like the next one of its chain; the chains' hashes come in many orders."""
    chains = [words(100 + c, 400) for c in range(30)]
    rows = [(4 * c + i, " ".join(w[28 * i : 28 * i + 300])) for c, w in enumerate(chains) for i in range(4)]
    found = {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: (i - i % 4, 1 if i % 4 in (0, 3) else 2) for i, _ in rows}


@pytest.mark.parametrize("sides", [(0, 0, 0, 0), (1, 2, 1, 2)])
def test_links_of_a_tile_keep_chains_together(sides):
    chain = words(100, 400)
    texts = [" ".join(chain[28 * i : 28 * i + 300]) for i in range(4)]
    for same in itertools.permutations(range(4)):
        tile = pa.table({"tile": [0] * 4, "side": sides, "same": same, "copies": [1] * 4, "text": texts})
        found = _verify(5, 0.8)(tile).to_pydict()
        assert dict(zip(found["same"], found["label"])) == dict.fromkeys(range(4), 0)


def test_language_on_documents_kept_apart(spark, data_root):
    docs = jobs.read_documents(spark, os.path.join(data_root, "sf0.01"))
    away = held_out("doc_id", 3, 1)
    found = identify(docs.where(away), *prototypes(docs.where(~away)))
    assert found.agg(F.avg((F.col("_language.lang") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_language_of_odd_texts(docs, spark):
    rows = {r.doc_id: r._language for r in identify(docs, *prototypes(docs)).collect()}
    assert all(rows[i].lang == "und" and rows[i].score == 0 for i in (0, 1, 2))
    assert rows[3].lang in ("en", "fr") and all(0 <= r.score <= 1 for r in rows.values())
    assert {r._language.lang for r in identify(docs, *prototypes(docs.limit(0))).collect()} == {"und"}


def test_documents_without_any_label_stay(docs):
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = with_language(docs.sparkSession, bare, "").collect()
    assert {r.doc_id for r in kept} == {r.doc_id for r in docs.collect()} - {0, 1, 2}
    assert {r.lang for r in kept} == {None}


def test_fingerprints(docs, texts):
    rows = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    order = sorted(range(len(texts)), reverse=True)
    for i, after in zip(order, order[1:] + order[:1]):
        changed = edited(texts[i] or "", texts[after] or "")
        assert rows[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert rows[i].n_chars == len(texts[i] or "")
    assert rows[5].fingerprint == rows[7].fingerprint != rows[6].fingerprint
    assert rows[10].near_edited > 0.4 > rows[10].near_next


def test_mix_reaches_its_targets(docs, spark, data_root):
    big = jobs.read_documents(spark, os.path.join(data_root, "sf0.01"))
    mix = mix_sources(big)
    rows = mix.toPandas()
    assert (rows.taken <= 2 * rows["size"]).all()
    by = rows.groupby(rows.source.fillna("~")).agg({"target": "first", "taken": "sum", "source_size": "first"})
    assert (by.taken / by.target - 1).abs().max() < 0.01
    assert math.isclose(by.target.sum(), 1.5 * by.source_size.sum())
    odd = mix_sources(docs)
    taken = odd.agg(F.sum("taken")).first()[0]
    written = apply_mix(docs, odd)
    assert sum(len(WORD.findall(r.text)) for r in written.collect()) == taken
    assert written.columns == docs.columns


def test_mix_has_every_source_with_words(spark):
    rows = [(1, "large", " ".join(words(5, 5000))), (2, "small", "only three words"), (3, "none", "")]
    taken = {r.source: r.taken for r in mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert 0 < taken["small"] <= 6 and taken["none"] == 0 and taken["large"] > 5000


def test_language_model(docs, vocabulary, texts):
    rows = {r.doc_id: r for r in score_texts(docs, held_out("doc_id", 7, 2), vocabulary).collect()}
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    away = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(w for t, a in zip(tokens, away) if not a for w in t)
    n, v = sum(counts.values()), len(counts)
    for i, t in enumerate(tokens):
        assert (rows[i].held_out, rows[i].n_tokens, rows[i].train_tokens) == (away[i], len(t), n)
        assert rows[i].n_known == sum(counts[w] > 0 for w in t)
        assert math.isclose(rows[i].base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t), rel_tol=1e-9)
        assert rows[i].score < 0 and math.isfinite(rows[i].score)


def test_language_model_without_training_texts(spark, vocabulary):
    """A table without rows, then one with no training row, a missing text, a repeated row and a clashing column."""
    schema = "doc_id long, text string, _chunk int"
    assert score_texts(spark.createDataFrame([], schema), F.lit(False), vocabulary).count() == 0
    held = score_texts(spark.createDataFrame([(1, "a b", 1), (None, None, 2), (1, "a b", 1)], schema), F.lit(True), vocabulary).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in held) == [(1, 0, 0, 0), (3, 0, 0, 0), (3, 0, 0, 0)]
    assert all(r.score < 0 and math.isfinite(r.score) for r in held)


def test_attention_learns_from_every_subword(docs, spark, vocabulary, library, texts):
    given = docs.select(F.col("doc_id").alias("_id"), F.lit(False).alias("_held"), "text")
    read = read_texts(given, spark.sparkContext.broadcast(vocabulary), "every subword")
    found = [r.ids for r in passages(read.where("ids is not null")).collect()]
    follows = Counter(pair for ids in found for pair in zip(ids, ids[1:]))
    expected = Counter()
    for text in texts:
        ids = [i for w in WORD.findall(text or "") for i in library.encode(" " + w.lower(), add_special_tokens=False).ids]
        expected.update(zip([-1, *ids], [*ids, -1]))
    assert follows == expected and max(map(len, found)) <= 257


def test_language_model_knows_the_order_of_words(spark, vocabulary):
    """Both scored texts have the same words; only one has them in the order of the training texts."""
    cycle = "one two three four five six "
    rows = [(i, cycle * 20) for i in range(2000)] + [(5000, cycle * 20), (5001, "six five four three two one " * 20)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r.doc_id: r.score / r.n_tokens for r in score_texts(table, F.col("doc_id") >= 5000, vocabulary).where("held_out").collect()}
    assert score[5000] > score[5001] + 0.5


def test_attention_gradients_and_fast_scoring():
    rng = np.random.default_rng(0)
    p = {k: v.astype(np.float64) for k, v in initial(20, np.full(20, 0.05)).items()}
    ids, following = rng.integers(0, 20, (2, 64))
    opening, used = np.array([True, False, True, False]), rng.random(64) < 0.8
    likely = lambda: (forward(p, ids, opening)[0] * distributions(p)[following]).sum(axis=1)
    assert np.allclose(log_probabilities(p, ids, following, opening, step=1), np.log10(likely()), atol=1e-5)
    slope = gradients(p, ids, following, opening, used)
    met, rows = slope["inputs"]
    slope["inputs"] = np.zeros_like(p["inputs"])
    slope["inputs"][met] = rows
    for name, value in p.items():
        at = tuple(rng.integers(0, s) for s in value.shape)
        sides = []
        for step in (1e-5, -2e-5):
            value[at] += step
            sides.append(-np.log(likely())[used].mean())
        value[at] += 1e-5
        assert math.isclose((sides[0] - sides[1]) / 2e-5, slope[name][at], rel_tol=1e-3, abs_tol=1e-6)


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(300, 8)), 1).tolist()  # rounded, so that scores tie
    vectors[20] = vectors[40] = vectors[60] = vectors[80]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(1000, None), (1100, [float("nan")] * 8), (None, vectors[0])]
    table = quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 1024.0, "vec_id", "embedding")
    found = exact_top_k(table.where("id % 100 = 0"), table, 10).collect()
    whole = np.floor(np.array(vectors, np.float32).astype(np.float64) * 1024)
    for q in (0, 100, 200):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:10]
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q)
        assert own == [(n + 1, i, int(scores[i])) for n, i in enumerate(best)]


def test_audit_finds_exactly_the_damage(spark):
    """The damage is made up for the test."""
    pages = spark.createDataFrame([(i, f"http://host/{i}", "text " * i) for i in range(200)], "page_id long, url string, html string")
    records = fixity.warc_records(pages, 3).cache()
    assert fixity.differing_records(records, records).count() == 0
    places = [(r.archive, r.offset) for r in records.orderBy("archive", "offset").select("archive", "offset").collect()]
    at = lambda p: (F.col("archive") == p[0]) & (F.col("offset") == p[1])
    broken = records.where(~at(places[5])).withColumn("record", F.when(at(places[90]), F.lit(b"?")).otherwise(F.col("record")))
    found = {(r.archive, r.offset): r.status for r in fixity.differing_records(records, broken).collect()}
    assert found == {places[5]: "missing", places[90]: "changed"}


def test_empty_tables(docs, vocabulary):
    none = docs.limit(0)
    for result in (
        count_tokens(none, vocabulary), pack_documents(none, vocabulary), remove_repeats(none), similar_documents(none),
        fingerprint_documents(none), mix_sources(none), score_texts(none, held_out("doc_id", 7, 2), vocabulary),
    ):
        assert result.count() == 0


@pytest.mark.parametrize("size", [3000.0, 100_000.0])
def test_top_k_of_few_and_large_vectors(spark, size):
    rng = np.random.default_rng(8)
    for n in (3, 400):
        vectors = rng.normal(size=(n, 5)) * np.where(rng.random((n, 1)) < 0.5, size, 1)
        table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
        whole = [[math.floor(1024 * x) for x in v] for v in vectors.tolist()]
        scores = [[(-sum(a * b for a, b in zip(v, w)), j) for j, w in enumerate(whole) if i != j] for i, v in enumerate(whole)]
        want = {(i, r + 1, j, -s) for i in range(0, n, 2) for r, (s, j) in enumerate(sorted(scores[i])[:10])}
        found = quantized(table, 1024.0, "vec_id", "embedding")
        assert {tuple(r) for r in exact_top_k(found.where("id % 2 = 0"), found, 10).collect()} == want


def test_a_fingerprint_does_not_depend_on_other_texts():
    rng = np.random.default_rng(1)
    given = ["", "a" * 3000, " ".join(words(3, 5000)), " ".join(words(4, 250_000)), *("".join(rng.choice(list("ab "), 400)) for _ in range(3000))]
    together = signatures(given)
    assert (together == np.concatenate([signatures([t]) for t in given])).all()
    assert len(given[3]) > 1 << 20 and (signatures(["", "", given[3]])[2] == together[3]).all()


def test_repeated_rows_are_mixed_like_other_documents(spark):
    rows = [(1, " ".join(words(5, 785)), "a", 1)] * 3 + [(2, " ".join(words(6, 1000)), "b", 2), (2, "few words", "b", 3)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _key int")
    plan = mix_sources(docs)
    written = apply_mix(docs, plan)
    assert written.columns == docs.columns
    count = Counter()
    for r in written.collect():
        count[r.source] += len(r.text.split())
    assert count == {r.source: r.n for r in plan.groupBy("source").agg(F.sum("taken").alias("n")).collect()}


def test_clashing_column_names(docs):
    odd = docs.withColumns({c: F.lit(c) for c in ("_row", "_language", "_repeats", "_kept", "_links", "_id", "_use", "own_row")})
    n = docs.count()
    for found in (identify(odd, *prototypes(odd)), remove_repeats(odd), one_of_each(odd), apply_mix(odd, mix_sources(odd))):
        rows = found.select("_row", "_id", "own_row").distinct().collect()
        assert [tuple(r) for r in rows] == [("_row", "_id", "own_row")]
    assert identify(odd, *prototypes(odd)).select("_language.lang").count() == remove_repeats(odd).select("_repeats.n_words").count() == n
