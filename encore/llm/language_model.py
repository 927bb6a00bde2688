"""Log-probabilities of whole documents under a language model learned from the training documents.

The model is a causal self-attention model over subword ids (see ``attention``): a text's probability is the
product of what it gives each subword, and the end, after those before. Next to it stands a baseline from
word counts, which takes no part in the model's score.

Every text is split and encoded once, in chunks of bounded size. A stored table keeps the subword ids of each
text, its words as numbers within the chunk, and each chunk's distinct words with their counts. Word counts cover the whole
corpus and are not broadcast: a join by word adds them up and returns them to the chunks that hold the word.
The attention model is trained on the whole text of all training documents, cut into passages, in one pass: each round takes
its share of the passages, each task starts from common parameters and works on the passages that it reads, and the average of
their results starts the next round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm import attention
from encore.llm.bpe import Encoder, Vocabulary
from encore.llm.storage import stored
from encore.llm.text import Texts, group_equal, lowered, ragged, slices, worker_cache

CHUNK_CHARS = 8_000_000
SLICE_IDS = 500_000  # subwords that are scored together, but for longer texts
END, REST = 0, 1  # the end of a text, and all ids that training texts lack
EDGE = -1  # stands for the end of a text among subword ids
END_KEY = 1  # stands for the end among the word hashes
PASSAGE_TOKENS = 256
TRAINER_PASSAGES = 4096
ROUNDS = 2
PARAMETERS_IN_ROW = 4096


def _encoder(shared, key: str) -> Encoder:
    return worker_cache(key, lambda: Encoder(Vocabulary(shared.value)))


def _streams(encoder: Encoder, joined: Texts, begins: np.ndarray, ends: np.ndarray, starts: np.ndarray, sample: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of all texts, each between two ends, and where each text's begin; equal words are encoded once."""
    spelled = [" " + joined.joined[a:b] for a, b in zip(begins[sample].tolist(), ends[sample].tolist())]
    subwords, first = encoder.encode(spelled)
    pieces = np.diff(first)[group]
    upto = np.append(0, np.cumsum(pieces))[starts]
    flat = np.full(upto[-1] + 2 * (len(starts) - 1), EDGE, np.int64)
    flat[ragged(upto[:-1] + 2 * np.arange(len(starts) - 1) + 1, np.diff(upto))] = subwords[ragged(first[:-1][group], pieces)]
    return flat, upto + 2 * np.arange(len(starts))


def _words(texts: list[str]) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    joined = Texts([lowered(t) for t in texts])
    begins, ends, starts = joined.words()
    return joined, begins, ends, starts, joined.hashes(begins, ends)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole rows with about CHUNK_CHARS characters of text each."""
    held, total = [], 0
    for batch in batches:
        for a, b in slices([t or "" for t in batch["text"].to_pylist()], CHUNK_CHARS):
            part = batch[a:b]
            if held and total + part.nbytes > CHUNK_CHARS:
                yield pa.Table.from_batches(held)
                held, total = [], 0
            held.append(part)
            total += part.nbytes
    if held:
        yield pa.Table.from_batches(held)


def _lists(flat: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(flat.astype(np.int32)))


def read_texts(rows: DataFrame, shared, key: str) -> DataFrame:
    """From (_id, _held, text) three kinds of rows, each with its ``_chunk``.

    Texts: ``words``, numbers of the words and the end, and ``ids``, the subword ids between two ends. Distinct words: ``code``,
    the number, ``key``, a hash, and ``n``, how often training texts have it. Subwords of training texts: ``key`` and ``n`` alone.
    """
    id_type = rows.schema["_id"].dataType.simpleString()
    schema = f"_chunk long, _id {id_type}, _held boolean, words array<int>, ids array<int>, code int, key long, n long"
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches):
        encoder = _encoder(shared, key)
        for number, table in enumerate(_chunks(batches)):
            chunk = (TaskContext.get().partitionId() << 32) + number
            texts, held = [t or "" for t in table["text"].to_pylist()], table["_held"].to_numpy()
            tokens, sizes, ids, pieces = [], [], [], []
            for a, b in slices(texts):
                joined, begins, ends, starts, words = _words(texts[a:b])
                flat, first = _streams(encoder, joined, begins, ends, starts, *group_equal(words))
                tokens.append(np.insert(words, starts[1:], END_KEY))
                sizes.append(np.diff(starts) + 1), ids.append(flat), pieces.append(np.diff(first))
            tokens, sizes, ids, pieces = (np.concatenate(x) for x in (tokens, sizes, ids, pieces))
            keys, code = np.unique(tokens, return_inverse=True)
            times = np.bincount(code, np.repeat(~held, sizes), len(keys)).astype(np.int64)
            learned = np.bincount(ids[np.repeat(~held, pieces) & (ids != EDGE)])
            met = np.flatnonzero(learned)
            for columns in (
                {"_id": table["_id"].combine_chunks(), "_held": table["_held"].combine_chunks(), "words": _lists(code, sizes), "ids": _lists(ids, pieces)},
                {"code": np.arange(len(keys), dtype=np.int32), "key": keys.view(np.int64), "n": times},
                {"key": met, "n": learned[met]},
            ):
                size = len(next(iter(columns.values())))
                columns["_chunk"] = np.full(size, chunk)
                types = {"_id": table["_id"].type, "_held": pa.bool_(), "words": pa.list_(pa.int32()), "ids": pa.list_(pa.int32()), "code": pa.int32()}
                arrays = [pa.array(columns[n]) if n in columns else pa.nulls(size, types.get(n, pa.int64())) for n in names]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return rows.mapInArrow(run, schema)


def passages(texts: DataFrame) -> DataFrame:
    """(ids): the subword ids of every text in consecutive passages.

    A passage starts with the last id of the one before, so each id but the first end follows another exactly once.
    """
    number = F.explode(F.sequence(F.lit(0), F.floor((F.size("ids") - 2) / PASSAGE_TOKENS).cast("int"))).alias("_number")
    return texts.select("ids", number).select(F.slice("ids", F.col("_number") * PASSAGE_TOKENS + 1, PASSAGE_TOKENS + 1).alias("ids"))


def _laid_out(flat: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Model inputs for runs of subword ids: ids, following ids, opening blocks, and used positions."""
    lengths = np.diff(starts) - 1
    first, opening = attention.blocks(lengths)
    ids, following = (np.full(len(opening) * attention.BLOCK, EDGE) for _ in range(2))
    used = np.zeros(len(ids), bool)
    at, source = ragged(first, lengths), ragged(starts[:-1], lengths)
    ids[at], following[at], used[at] = flat[source], flat[source + 1], True
    return ids, following, opening, used


def _trainer(start: dict[str, np.ndarray], place: np.ndarray, turn: int):
    """One model for each task: the average of those trained on its passages, in rows of many parameters with the number of passages."""

    def trained(lists: list[pa.Array]) -> np.ndarray:
        lists = pa.concat_arrays(lists)
        starts = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        ids, following, opening, used = _laid_out(lists.flatten().to_numpy(), starts)
        done = attention.train(start, place[ids], place[following], opening, used, rate=0.04 / (1 + turn), seed=turn)
        return np.concatenate([v.ravel() for v in done.values()]) * len(lists)

    def run(batches):
        held, waiting, total, passed = [], 0, 0, 0
        for batch in batches:
            for a in range(0, len(batch), TRAINER_PASSAGES):
                part = batch.column(0)[a : a + TRAINER_PASSAGES]
                held.append(part)
                waiting += len(part)
                if waiting >= TRAINER_PASSAGES:
                    total, passed, held, waiting = total + trained(held), passed + waiting, [], 0
        if waiting:
            total, passed = total + trained(held), passed + waiting
        if passed:
            rows = [total[a : a + PARAMETERS_IN_ROW] for a in range(0, len(total), PARAMETERS_IN_ROW)]
            columns = [pa.array(np.arange(len(rows), dtype=np.int32)), pa.array(np.full(len(rows), passed)), pa.array(rows, pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["i", "n", "v"])

    return run


def fit_attention(texts: DataFrame, often: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Parameters from the subword ids of stored training texts, and for every id its place in the model and its log10 share of that place.

    ``often`` counts each id in those texts. Every id that occurs has a place of its own; all others share one evenly.
    The last entry of both arrays is that of the end.
    """
    met = np.flatnonzero(often)
    place = np.full(len(often) + 1, REST)
    place[met], place[EDGE] = np.arange(2, 2 + len(met)), END
    share = np.where(place == REST, -math.log10(max(1, len(often) - len(met))), 0)
    n_texts = texts.count()
    seen = np.concatenate([[n_texts, 0], often[met]]) + 1
    parameters = attention.initial(len(seen), seen / seen.sum())
    n = texts.agg(F.sum(F.floor((F.size("ids") - 2) / PASSAGE_TOKENS) + 1)).first()[0] or 0
    # few texts in many files still train one model for long enough
    tasks = max(1, math.ceil(n / TRAINER_PASSAGES / ROUNDS))
    dealt = passages(texts).withColumn("_turn", F.monotonically_increasing_id() % ROUNDS)
    shapes = {k: v.shape for k, v in parameters.items()}

    for turn in range(ROUNDS):
        trained = dealt.where(F.col("_turn") == turn).select("ids").coalesce(tasks).mapInArrow(_trainer(parameters, place, turn), "i int, n long, v array<float>")
        each = trained.select("i", "n", F.posexplode("v").alias("at", "v"))
        averaged = each.groupBy("i", "at").agg((F.sum("v") / F.sum("n")).alias("v")).toPandas()
        if len(averaged):
            flat = averaged.sort_values(["i", "at"])["v"].to_numpy(np.float32)
            ends = np.cumsum([math.prod(s) for s in shapes.values()])
            parameters = {k: part.reshape(s) for (k, s), part in zip(shapes.items(), np.split(flat, ends[:-1]))}
    return parameters, place, share


def _model_scores(parameters: dict, place: np.ndarray, share: np.ndarray):
    """Replaces the subword ids in the last column by the model's log10 probability of the text."""

    def scores(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
        ids, following, opening, used = _laid_out(flat, starts)
        logs = attention.log_probabilities(parameters, place[ids], place[following], opening)[used] + share[following[used]]
        return np.add.reduceat(logs, starts[:-1] - np.arange(len(starts) - 1))

    def run(batches):
        for batch in batches:
            ids = batch["ids"]
            starts, flat = np.append(0, np.cumsum(ids.value_lengths().to_numpy())), ids.flatten().to_numpy()
            cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, starts[-1], SLICE_IDS)), len(batch)))
            for a, b in zip(cuts[:-1], cuts[1:]):
                score = scores(flat[starts[a] : starts[b]], starts[a : b + 1] - starts[a]).astype(np.float64)
                part = batch[a:b]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(score)], names=[*part.schema.names[:-1], "score"])

    return run


def _base_sums(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """For each text of a chunk: tokens, known tokens, and the sum of log10(count + 1)."""
    words = texts["words"].combine_chunks()
    sizes, codes = words.value_lengths().to_numpy().astype(np.int64), words.flatten().to_numpy()
    counts = np.zeros(codes.max() + 1, np.int64)
    counts[answers["code"].to_numpy()] = answers["c"].to_numpy()
    often = counts[codes]
    total = lambda x: np.add.reduceat(x, np.cumsum(sizes) - sizes)
    columns = [texts["_id"], texts["_held"], sizes, total((often > 0).astype(np.int64)), total(np.log10(often + 1.0)), texts["score"]]
    return pa.table(columns, names=["_id", "_held", "n_tokens", "n_known", "logs", "score"])


def score_texts(docs: DataFrame, held_out: Column, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row.

    Tokens are the words of the text with A to Z in lower case, and one end. The model and the counts learn from
    rows where ``held_out`` is false. ``base_score`` is the add-one unigram log10 probability from word counts,
    ``score`` that of the attention model alone. A NULL text counts as empty and has the end alone. Without training rows
    nothing is known and the attention model stays as it starts. Repeated rows count as often as they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(held_out, F.lit(False)).alias("_held"), F.col(text_col).alias("text"))
    read = stored(read_texts(rows, shared, f"encode {hash(tokenizer_json)}"), "encoded-texts")
    texts, words = read.where(F.col("ids").isNotNull()).select("_chunk", "_id", "_held", "words", "ids"), read.where(F.col("code").isNotNull())

    often = np.zeros(1 + max(Vocabulary(tokenizer_json).all_ids()), np.int64)
    for row in read.where(F.col("code").isNull() & F.col("key").isNotNull()).groupBy("key").agg(F.sum("n").alias("n")).collect():
        often[row.key] = row.n  # at most one row for each entry of the vocabulary
    fitted = fit_attention(texts.where(~F.col("_held")).select("ids"), often)

    counts = stored(words.where("n > 0").groupBy("key").agg(F.sum("n").alias("c")), "word-counts")
    known = counts.agg(F.count(F.lit(1)).alias("kinds"), F.coalesce(F.sum("c"), F.lit(0)).alias("n")).first()
    answers = words.select(F.col("_chunk").alias("chunk"), "code", "key").join(counts, "key").select("chunk", "code", "c")
    id_type = docs.schema[id_col].dataType.simpleString()
    modelled = texts.mapInArrow(_model_scores(*fitted), f"_chunk long, _id {id_type}, _held boolean, words array<int>, score double")
    schema = f"_id {id_type}, _held boolean, n_tokens long, n_known long, logs double, score double"
    scored = modelled.groupBy("_chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_base_sums, schema)
    base = F.col("logs") - F.col("n_tokens") * math.log10(known.n + known.kinds + 1)
    return scored.select(
        F.col("_id").alias(id_col), F.col("_held").alias("held_out"), "n_tokens", "n_known", F.lit(known.n).cast("long").alias("train_tokens"),
        base.alias("base_score"), "score",
    )
