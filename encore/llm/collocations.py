"""Words that belong together: phrases that occur far more often than their parts lead to expect.

Counting all phrases of a corpus takes a suffix tree over its words, cut off at the longest phrase. It
is built in parts that fit in memory. All suffixes that begin with the same word form one subtree; a first
pass counts them. Where a word begins more suffixes than the budget allows, its subtree is divided by the
second word, and if need be by the third. Subtrees are dealt to groups within the budget, each
group is built on its own from its sorted suffixes, and a phrase's count is the sum over the leaves below it.

A task sends each distinct suffix once with its number of occurrences, so a passage that many documents
share costs no more than any other. Words travel as codes into a list of the words of their group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.storage import stored
from encore.llm.text import Texts, group_equal, mix, slices

DEPTH = 4
CHUNK = 1 << 20  # suffixes that a task sorts at once; codes and positions of a chunk then fit 64 bits
GROUP_SUFFIXES = 1 << 21
MAX_GROUPS = 1 << 20  # a larger corpus gets larger groups, so the list of divided subtrees stays bounded
COUNTS = "lang string, phrase string, size int, n long"

_KIND = np.zeros(256, np.uint8)  # 1 for blanks between words, 2 for what ends a piece
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2


@dataclass
class Suffixes:
    """The suffixes that start in a stretch of text: ``codes`` has up to DEPTH words of each, 0 where its piece has ended.

    Code c stands for word c - 1 of ``words``.
    """

    words: pa.Array
    codes: np.ndarray

    def phrases(self, codes: np.ndarray) -> pa.Array:
        """The words of each row of codes, joined by a space."""
        parts = [self.words.take(pa.array(c - 1)).cast(pa.large_string()) for c in codes.T]
        return pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if len(parts) > 1 else parts[0]


def suffixes(texts: list[str]):
    """All suffixes of the texts' pieces, in stretches of at most CHUNK."""
    data = np.frombuffer(b"\n".join(t.encode("utf-8", "surrogatepass") for t in texts).lower(), np.uint8)  # changes A to Z only
    kind = _KIND[data]
    inside = kind == 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
    begins, ends = edges[::2], edges[1::2]
    if not len(begins):
        return
    letters = data[inside]
    offsets = np.zeros(len(begins) + 1, np.int64)
    np.cumsum(ends - begins, out=offsets[1:])
    piece = np.searchsorted(np.flatnonzero(kind == 2), begins)
    for a in range(0, len(begins), CHUNK):
        b = min(a + CHUNK + DEPTH - 1, len(begins))  # the last suffixes reach into the next stretch
        here = pa.py_buffer(offsets[a : b + 1] - offsets[a])
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), b - a, [None, here, pa.py_buffer(letters[offsets[a] : offsets[b]])])
        coded = words.dictionary_encode()
        code = np.append(coded.indices.to_numpy().astype(np.int64) + 1, np.zeros(DEPTH, np.int64))
        own = np.append(piece[a:b], np.full(DEPTH, -1))
        n = min(CHUNK, b - a)
        codes = np.stack([np.where(own[k : k + n] == own[:n], code[k : k + n], 0) for k in range(DEPTH)], axis=1)
        yield Suffixes(coded.dictionary, codes)


def distinct(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One position of each distinct combination of keys below 2**21, the number of that combination for every row, and its size."""
    at, group = None, None
    for key in keys:
        packed = key if group is None else group << 21 | key
        at, group = group_equal(packed.astype(np.uint64) << np.uint64(21))
    return at, group, np.bincount(group, minlength=len(at))


@dataclass
class Divided:
    """Subtrees over the budget, for each language: words, and pairs of words."""

    words: dict[str, pa.Array] = field(default_factory=dict)
    pairs: dict[str, tuple[pa.Array, pa.Array]] = field(default_factory=dict)

    def depth(self, lang: str, found: Suffixes) -> np.ndarray:
        """How many words decide on the group of each suffix: 1, and one more for each divided subtree that it is in."""
        first, second = found.codes[:, 0], found.codes[:, 1]
        if lang not in self.words:
            return np.ones(len(first), np.int64)
        heavy = np.append(False, pc.is_in(found.words, value_set=self.words[lang]).to_numpy(zero_copy_only=False))
        out = 1 + heavy[first].astype(np.int64)
        if lang in self.pairs:
            known = [pc.index_in(w, value_set=found.words) for w in self.pairs[lang]]
            both = pc.and_(known[0].is_valid(), known[1].is_valid())
            a, b = (k.filter(both).to_numpy().astype(np.int64) + 1 for k in known)
            out += np.isin(first << 21 | second, a << 21 | b)
        return out


def by_language(batch: pa.RecordBatch):
    """(language, texts) for a batch, a slice of bounded size at a time."""
    langs = batch.column("_lang")
    for lang in pc.unique(langs).to_pylist():
        texts = batch.column("_text").filter(pc.equal(langs, lang)).to_pylist()
        for a, b in slices(texts, 4 * CHUNK):
            yield lang, texts[a:b]


def _prefix_counter(size: int, divided: Divided):
    """How often each word occurs, or each pair of words whose first word has a divided subtree."""

    def run(batches):
        for batch in batches:
            for lang, texts in by_language(batch):
                for found in suffixes(texts):
                    codes = found.codes[:, :size]
                    if size > 1:
                        codes = codes[(divided.depth(lang, found) == size) & (codes[:, -1] > 0)]
                    if not len(codes):
                        continue
                    at, _, n = distinct(*codes.T)
                    phrases = found.phrases(codes[at]).cast(pa.string())
                    columns = [pa.array([lang] * len(at), pa.string()), phrases, pa.array(np.full(len(at), size, np.int32)), pa.array(n)]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "size", "n"])

    return run


def word_hashes(words: pa.Array) -> np.ndarray:
    texts = Texts([w.decode("utf-8", "surrogatepass") for w in words.to_pylist()])
    return np.append(np.uint64(0), texts.hashes(texts.starts[:-1], texts.starts[1:]))


def _suffix_sender(n_groups: int, divided: Divided):
    """Each distinct suffix of two words or more, packed in one row for each group that it goes to."""

    def run(batches):
        for batch in batches:
            for lang, texts in by_language(batch):
                for found in suffixes(texts):
                    depth = divided.depth(lang, found)
                    long = found.codes[:, 1] > 0
                    codes, depth = found.codes[long], depth[long]
                    if not len(codes):
                        continue
                    at, _, n = distinct(*codes.T)
                    codes, depth = codes[at], depth[at]
                    hashes = word_hashes(found.words)
                    key = hashes[codes[:, 0]]
                    for k in (1, 2):
                        key = np.where(depth > k, mix(key * np.uint64(3) + hashes[codes[:, k]]), key)
                    group = (mix(key) % np.uint64(n_groups)).astype(np.int64) * 4 + depth
                    order = np.sort(group << 20 | np.arange(len(group))) & (CHUNK - 1)
                    yield _packed(lang, found.words, codes[order], n[order], group[order])

    return run


def _packed(lang: str, words: pa.Array, codes: np.ndarray, n: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
    """Rows of suffixes with one group each. Codes are renumbered, as a group's row brings along only its own words."""
    heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    bounds = np.append(heads, len(group))
    number = np.repeat(np.arange(len(heads)), np.diff(bounds))
    keys = (number[:, None] << 21 | codes).ravel()
    at, place = group_equal(keys.astype(np.uint64) << np.uint64(22))
    used = keys[at]
    own = np.searchsorted(used, np.arange(len(heads)) << 21)  # where each group's words begin
    local = (place.reshape(codes.shape) - own[number][:, None]).astype("<i4")
    spelled = pa.concat_arrays([pa.array([b""], pa.large_binary()), words]).take(pa.array(used & ((1 << 21) - 1)))
    lists = pa.LargeListArray.from_arrays(pa.array(np.append(own, len(used))), spelled.cast(pa.large_string()))
    blob = lambda x: pa.Array.from_buffers(pa.large_binary(), len(heads), [None, pa.py_buffer(bounds * x.itemsize), pa.py_buffer(np.ascontiguousarray(x))]).cast(pa.binary())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(group[heads]), pa.array([lang] * len(heads), pa.string()), pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string()),
            *[blob(c) for c in local.T], blob(n.astype("<i8")),
        ],
        names=["_group", "lang", "words", *[f"w{k}" for k in range(DEPTH)], "n"],
    )


SENT = f"_group long, lang string, words string, {', '.join(f'w{k} binary' for k in range(DEPTH))}, n binary"


def _tree_reader(min_count: int):
    """The phrases below the root of each subtree of a group that occur ``min_count`` times or more."""

    def run(table: pa.Table) -> pa.Table:
        out = []
        top = table.column("_group")[0].as_py() % 4  # words that all suffixes of a subtree share
        for lang in pc.unique(table.column("lang")).to_pylist():
            rows = table.filter(pc.equal(table.column("lang"), lang)).combine_chunks()
            lists = pc.split_pattern(rows.column("words").combine_chunks().cast(pa.large_string()), " ")
            coded = lists.flatten().dictionary_encode()
            starts = lists.offsets.to_numpy()[:-1]
            read = lambda name, kind: [np.frombuffer(x, kind) for x in rows.column(name).to_pylist()]
            n = read("n", "<i8")
            shift = np.repeat(starts - starts[0], [len(x) for x in n])
            number = coded.indices.to_numpy()
            codes = np.stack([number[np.concatenate(read(f"w{k}", "<i4")) + shift] for k in range(DEPTH)])
            ended = coded.dictionary.index("").as_py()
            order = np.lexsort(codes[::-1])
            codes, below = codes[:, order], np.concatenate(n)[order]
            new = np.zeros(codes.shape[1], bool)
            new[0] = True
            for size in range(1, DEPTH + 1):
                new[1:] |= codes[size - 1, 1:] != codes[size - 1, :-1]
                if size < max(2, top):
                    continue
                nodes = np.flatnonzero(new)
                total = np.add.reduceat(below, nodes)
                keep = (total >= min_count) & (codes[size - 1, nodes] != ended)
                found = Suffixes(coded.dictionary, None).phrases(codes[:size, nodes[keep]].T + 1)
                k = len(found)
                out.append(pa.table([pa.array([lang] * k, pa.string()), found.cast(pa.string()), pa.array([size] * k, pa.int32()), pa.array(total[keep])], names=["lang", "phrase", "size", "n"]))
        return pa.concat_tables(out)

    return run


def phrase_counts(texts: DataFrame, min_count: int, group_suffixes: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """Counts of words, and of all phrases of up to DEPTH words, that occur ``min_count`` times or more in a language.

    ``texts`` has (_lang, _text). Also returned: the number of words of each language.
    """
    add_up = lambda df: df.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    words = stored(add_up(texts.mapInArrow(_prefix_counter(1, Divided()), COUNTS)), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    n_suffixes = totals.agg(F.sum("n")).first()[0] or 0
    budget = max(group_suffixes, math.ceil(n_suffixes / MAX_GROUPS))
    n_groups = max(1, math.ceil(2 * n_suffixes / budget))

    divided, counted = Divided(), [words]
    heavy = words.where(F.col("n") > budget // 2).collect()  # at most 2 * MAX_GROUPS rows, by the choice of the budget
    for lang in {r.lang for r in heavy}:
        divided.words[lang] = pa.array([r.phrase.encode() for r in heavy if r.lang == lang], pa.large_binary())
    if heavy:
        pairs = stored(add_up(texts.mapInArrow(_prefix_counter(2, divided), COUNTS)).where(F.col("n") > budget // 2), "pair-counts")
        counted.append(pairs)
        over = [(r.lang, *r.phrase.encode().split(b" ")) for r in pairs.collect()]  # as bounded as the words
        for lang in {lang for lang, *_ in over}:
            divided.pairs[lang] = tuple(pa.array([r[k] for r in over if r[0] == lang], pa.large_binary()) for k in (1, 2))
    sent = texts.mapInArrow(_suffix_sender(n_groups, divided), SENT)
    trees = sent.repartition(n_groups, "_group").groupBy("_group").applyInArrow(_tree_reader(min_count), COUNTS)
    for part in counted:
        trees = trees.unionByName(part.where(F.col("n") >= min_count))
    return stored(trees, "phrase-counts"), totals


def collocations(
    docs: DataFrame,
    top: int = 2000,
    min_count: int = 30,
    inside: int = 80,
    text_col: str = "text",
    lang_col: str = "lang",
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase occurs ``a`` times, at least ``min_count``. Cut in two after any word, its parts occur ``l`` and ``r``
    times, and the cut with the lowest score floor(2000000 a / (l + r)) counts, the first of equal ones. ``n`` is
    the number of all words of the language. A phrase that stands inside a longer one in ``inside`` of 100 places or
    more is left out. Ties in score go to the more frequent phrase, then to the one that sorts first.

    Words are runs of characters other than blanks and tabs, with A to Z in lower case; phrases do not reach across
    line breaks and ``.,;:!?``. A NULL language counts as 'und'; NULL and empty texts have no words; repeated rows count each
    time.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`"), F.lit("und")).alias("_lang"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("_text"))
    counts, totals = phrase_counts(texts, min_count, group_suffixes)
    words = F.split("phrase", " ")
    cuts = counts.where("size > 1").select(
        "lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    )
    cuts = cuts.select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("_left"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.col("size")), " ").alias("_right"),
    )
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = stored(cuts.join(part("_left", "l"), ["lang", "_left"]).join(part("_right", "r"), ["lang", "_right"]), "phrase-cuts")

    # a phrase inside a longer one is also inside one with a single word more, which is at least as frequent
    longer = lambda count: (F.col("size") > 2) & (F.col("a").cast("decimal(20)") * 100 >= F.col(count).cast("decimal(20)") * inside)
    covered = cuts.where(longer("l") & (F.col("cut") == F.col("size") - 1)).select("lang", F.col("_left").alias("phrase")).union(
        cuts.where(longer("r") & (F.col("cut") == 1)).select("lang", F.col("_right").alias("phrase"))
    )
    score = F.expr("(cast(a as decimal(20)) * 2000000) div (cast(l as decimal(20)) + r)")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("_best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (
        best.join(covered.distinct(), ["lang", "phrase"], "left_anti")
        .select("lang", "phrase", "a", "_best.l", "_best.r", "_best.score")
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= top)
    )
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
