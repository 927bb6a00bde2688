"""Token counts of whole texts from a finite-state transducer compiled out of a BPE vocabulary.

Reading a piece byte by byte, the number of tokens of what has been read so far depends only on
where unfinished vocabulary entries could have begun and on the token that ended there. Those facts
form the state; a transition carries by how much the count changes. States are made when a text
first needs them and are kept by the worker process.

Texts are cut into chunks of equal length that all advance together. A chunk's map from incoming
state to outgoing state and count is constant once a piece begins inside it, since a piece always
starts afresh. So each chunk is first run from its first piece on; then a scan over the chunks
composes the maps by feeding every head with the state that the chunk before it leaves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from encore.llm.bpe import Vocabulary, piece_starts, split_special
from encore.llm.text import Texts, slices, worker_cache

CHUNK_BYTES = 64
MAX_STATES = 400_000  # a table that has grown past this is dropped between slices and grows anew
IDLE, START = 1, 2


class Transducer:
    """Dense table: state and byte to next state (upper bits) and change of the count (lower bits)."""

    def __init__(self, vocabulary: Vocabulary):
        self.ids, self.merges = vocabulary.ids, vocabulary.merges
        self.special = vocabulary.special
        self.prefixes = {t[:i] for t in self.ids for i in range(len(t))}
        self.parts = {a + b: (a, b) for a, b in self.merges}
        self.spines: dict = {}
        self.holds: dict = {}
        self.column = np.zeros(256, np.int64)
        self.columns = 0
        self.reset()

    def reset(self) -> None:
        self.states = [None, None, ((b"", None, 0),)]
        self.numbers = {self.states[START]: START}
        self.table = np.zeros((MAX_STATES + (1 << 17), 128 if self.columns < 100 else 257), np.int32)
        self.table[IDLE] = IDLE << 8 | 128

    def spine(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The pieces that stood at one end of a token while it was merged, each with the rank that ended it."""
        if (token, side) not in self.spines:
            found, until, piece = [], len(self.merges) + 1, token
            while True:
                found.append((piece, until))
                if piece not in self.parts:
                    break
                until, piece = self.merges[self.parts[piece]], self.parts[piece][side]
            self.spines[token, side] = found
        return self.spines[token, side]

    def border_holds(self, left: bytes | None, right: bytes) -> bool:
        """Whether two tokens stay as they are side by side: no merge across comes before those inside them."""
        if left is None:
            return True
        known = self.holds.get((left, right))
        if known is None:
            none = len(self.merges) + 1
            known = not any(
                (rank := self.merges.get((a, b), none)) < a_until and rank <= b_until and rank < none
                for a, a_until in self.spine(left, 1)
                for b, b_until in self.spine(right, 0)
            )
            self.holds[left, right] = known
        return known

    def add(self, state: int, byte: int) -> None:
        """Make the transition that leaves ``state`` by ``byte``."""
        live, b = self.states[state], bytes([byte])
        token, change = next(
            (read + b, count + 1) for read, last, count in live if read + b in self.ids and self.border_holds(last, read + b)
        )
        after = ((b"", token, 0), *((read + b, last, count - change) for read, last, count in live if read + b in self.prefixes))
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
            if len(self.states) > len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table[: 1 << 17])])
        self.table[state, self.column[byte]] = self.numbers[after] << 8 | change + 128

    def columns_for(self, data: np.ndarray) -> None:
        """Give every byte value that occurs a column of the table."""
        for byte in np.flatnonzero(np.bincount(data, minlength=256)):
            if not self.column[byte]:
                self.columns += 1
                self.column[byte] = self.columns
                if self.columns >= self.table.shape[1]:
                    self.table = np.pad(self.table, ((0, 0), (0, 257 - self.table.shape[1])))
                self.table[IDLE, self.columns] = IDLE << 8 | 128
        if self.table[IDLE, 1] == 0:
            self.table[IDLE] = IDLE << 8 | 128

    def advance(self, states: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One byte for every chunk: the next states and the changes of the counts."""
        columns = self.column[data]
        found = self.table[states, columns]
        missing = np.flatnonzero(found == 0)
        if len(missing):
            for pair in np.unique(states[missing].astype(np.int64) << 8 | data[missing]).tolist():
                self.add(pair >> 8, pair & 255)
            found = self.table[states, columns]
        return found >> 8, (found & 255) - 128

    def changes(self, data: np.ndarray, fresh: np.ndarray) -> np.ndarray:
        """The change of the token count at every byte; ``fresh`` marks bytes that begin a piece."""
        n = len(data)
        chunks = -(-n // CHUNK_BYTES)
        by_step = np.zeros(chunks * CHUNK_BYTES, np.uint8)
        by_step[:n] = data
        begins = np.zeros(chunks * CHUNK_BYTES, bool)
        begins[:n] = fresh
        begins[n:] = True
        by_step[n:] = data[0]
        grid, begins = np.ascontiguousarray(by_step.reshape(chunks, -1).T), np.ascontiguousarray(begins.reshape(chunks, -1).T)
        change = np.zeros(grid.shape, np.int16)
        states = np.full(chunks, IDLE, np.int64)
        for step in range(CHUNK_BYTES):
            states[begins[step]] = START
            states, change[step] = self.advance(states, grid[step])
        # the scan: heads take the state that the chunk before them leaves, in text order
        head = np.where(begins.any(axis=0), begins.argmax(axis=0), CHUNK_BYTES)
        waiting = np.flatnonzero(head > 0)
        while len(waiting):
            ready = waiting[states[waiting - 1] != IDLE]
            waiting = waiting[states[waiting - 1] == IDLE]
            now = states[ready - 1]
            for step in range(int(head[ready].max())):
                going = head[ready] > step
                ready, now = ready[going], now[going]
                now, change[step, ready] = self.advance(now, grid[step, ready])
                through = ready[head[ready] == CHUNK_BYTES]
                if step == CHUNK_BYTES - 1 and len(through):
                    states[through] = now[head[ready] == CHUNK_BYTES]
        return change.T.reshape(-1)[:n]

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; special strings inside a text count as one token."""
        parts, owner, special = split_special(texts, self.special)
        for at in special:
            parts[at] = ""
        counts = np.zeros(len(texts), np.int64)
        np.add.at(counts, owner[list(special)], 1)
        joined = Texts(parts)
        if len(joined.points):
            data = np.frombuffer(joined.joined.encode("utf-8", "surrogatepass"), np.uint8)
            self.columns_for(data)
            first = (data & 0xC0) != 0x80  # bytes that begin a character
            fresh = np.zeros(len(data), bool)
            fresh[first] = piece_starts(joined)
            sums = np.zeros(len(data) + 1, np.int64)
            np.cumsum(self.changes(data, fresh), out=sums[1:])
            at = np.append(np.flatnonzero(first), len(data))[joined.starts]
            np.add.at(counts, owner, sums[at[1:]] - sums[at[:-1]])
        if len(self.states) > MAX_STATES:
            self.reset()
        return counts


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) for every row, counted by the transducer.

    ``tokenizer_json`` is the content of a byte-level BPE file of the ``tokenizers`` library. The counts
    are those of that library without added special tokens. A NULL text counts as empty: 0 tokens.
    Rows are kept as they are, repeated or with a NULL id; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    kind = docs.schema[id_col].dataType
    key = f"count {hash(tokenizer_json)}"

    def run(batches):
        machine = worker_cache(key, lambda: Transducer(Vocabulary(shared.value)))
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            tokens = [machine.count(texts[a:b]) for a, b in slices(texts)]
            size = [len(t.encode("utf-8", "surrogatepass")) for t in texts]
            n = np.concatenate(tokens) if tokens else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(n, pa.int64()), pa.array(n > limit)],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"],
            )

    schema = f"`{id_col}` {kind.simpleString()}, n_bytes long, n_tokens long, over_limit boolean"
    return docs.select(id_col, text_col).mapInArrow(run, schema)
