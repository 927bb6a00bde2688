"""Fill-in-the-middle examples: texts cut in three parts, with the middle moved to the end.

Cuts are drawn from a hash of the document's id, so a rerun gives the same examples. Texts are handled as
UTF-8 bytes. To convert between code points and bytes, only the characters of several bytes are recorded:
where each one starts and how many bytes it has beyond the first. A binary search among them converts a
cut; between them both counts run alike, so plain ASCII text needs no table at all.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.text import slices

MARKS = ("<P>", "<S>", "<M>")  # what stands before the prefix, the suffix and the middle


class WideCharacters:
    """The characters of several bytes in UTF-8 data, for conversion between bytes and code points."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        self.excess = np.zeros(len(lead) + 1, np.int64)
        np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0), out=self.excess[1:])

    def chars(self, n_bytes: np.ndarray) -> np.ndarray:
        """Code points in the first ``n_bytes`` bytes, which must end with a whole character."""
        return n_bytes - self.excess[np.searchsorted(self.at, n_bytes)]

    def bytes(self, n_chars: np.ndarray) -> np.ndarray:
        """Bytes of the first ``n_chars`` code points."""
        return n_chars + self.excess[np.searchsorted(self.at - self.excess[:-1], n_chars)]


def cut_places(texts: list[bytes], draws: np.ndarray, unit: str) -> tuple[np.ndarray, ...]:
    """For each text: its units, the bytes before its two cuts, and the code points of prefix and middle.

    ``draws`` has two numbers for each text; modulo units + 1 they are the units before a cut.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    wide = WideCharacters(data)
    chars_before = wide.chars(starts)
    if unit == "line":
        breaks = np.flatnonzero(data == 10) + 1
        first = np.searchsorted(breaks, starts, side="right")
        full = np.searchsorted(breaks, starts + sizes, side="right") - first
        ended = np.where(full > 0, breaks[np.minimum(first + full, len(breaks)) - 1] if len(breaks) else 0, starts)
        n = full + (ended < starts + sizes)
    else:
        n = wide.chars(starts + sizes) - chars_before
    cuts = np.sort(draws % (n + 1)[:, None], axis=1)
    if unit == "line":
        places = np.append(breaks, 0)[np.minimum(first[:, None] + np.maximum(cuts, 1) - 1, len(breaks))]
        places = np.where(cuts == 0, starts[:, None], np.where(cuts > full[:, None], (starts + sizes)[:, None], places))
    else:
        places = wide.bytes(chars_before[:, None] + cuts)
    chars = wide.chars(places)
    return n, places - starts[:, None], chars[:, 0] - chars_before, chars[:, 1] - chars[:, 0]


def _rearranger(unit: str, rate: int, suffix_first: int, marks: tuple[str, str, str]):
    before_prefix, before_suffix, before_middle = (m.encode() for m in marks)

    def run(batches):
        for batch in batches:
            whole = [t or "" for t in batch.column("_text").to_pylist()]
            draws = np.array(batch.column("_draws").to_pylist(), np.int64).reshape(-1, 4)
            columns = [[] for _ in range(5)]
            for a, b in slices(whole):
                texts = [t.encode("utf-8", "surrogatepass") for t in whole[a:b]]
                n, cuts, prefix_chars, middle_chars = cut_places(texts, draws[a:b, :2], unit)
                forms, outputs = [], []
                for text, (i, j), (share, order) in zip(texts, cuts.tolist(), (draws[a:b, 2:] % 100).tolist()):
                    if not text or share >= rate or before_prefix in text or before_suffix in text or before_middle in text:
                        forms.append("plain")
                        outputs.append(text)
                        continue
                    prefix, suffix = before_prefix + text[:i], before_suffix + text[j:]
                    forms.append("spm" if order < suffix_first else "psm")
                    outputs.append((suffix + prefix if order < suffix_first else prefix + suffix) + before_middle + text[i:j])
                plain = np.array([f == "plain" for f in forms], bool)
                columns[0].append(pa.array(n, pa.int64()))
                columns[1].append(pa.array(forms, pa.string()))
                columns[2].append(pa.array(prefix_chars, pa.int64(), mask=plain))
                columns[3].append(pa.array(middle_chars, pa.int64(), mask=plain))
                columns[4].append(pa.array(outputs, pa.binary()).cast(pa.string()))
            if len(whole):
                found = [pa.concat_arrays(c) for c in columns]
                yield pa.RecordBatch.from_arrays([batch.column(0), *found], names=["_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return run


def infill_examples(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    unit: str = "line",
    rate: int = 100,
    suffix_first: int = 50,
    seed: int = 7,
    marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """One fill-in-the-middle example for each row: (id_col, n, form, prefix_chars, middle_chars, output).

    A text has ``n`` units, lines with their breaks or characters (``unit`` 'line' or 'char'), and is cut
    between units, the same place twice and its ends included. ``form`` tells the order: 'psm' is prefix,
    suffix, middle; 'spm' is suffix, prefix, middle, for ``suffix_first`` in 100 texts; 'plain' leaves the text
    as it is, as the parts could not be told apart or ``rate`` in 100 texts is reached. Part lengths are in
    code points, NULL for plain texts. NULL and empty texts give a plain empty example, as do texts that hold a
    mark a plain copy. Equal rows give equal examples; a NULL id counts as an empty one. Other columns are dropped.
    """
    if unit not in ("line", "char"):
        raise ValueError(f"unknown unit {unit!r}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])
    given = docs.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").alias("_text"), draws.alias("_draws"))
    kind = given.schema["_id"].dataType.simpleString()
    schema = f"_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return given.mapInArrow(_rearranger(unit, rate, suffix_first, marks), schema).withColumnRenamed("_id", id_col)


def restored_text(output: Column | str, form: Column | str, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text of an example, from its output and form alone."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(re.escape(m) for m in marks), -1)
    part = lambda i: F.get(parts, F.lit(i))
    in_order = F.when(form == "psm", F.concat(part(1), part(3), part(2))).otherwise(F.concat(part(2), part(3), part(1)))
    return F.when(form == "plain", output).otherwise(in_order)
