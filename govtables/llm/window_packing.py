"""Packing tokenised documents into short windows while they are read.

*Bounded-space online packing*: each task keeps at most ``open_windows``
unfinished windows and puts every arriving piece where it leaves the least
room.  When none has room and no more may be opened, the fullest is emitted,
topped up with the head of the arriving piece, so that it needs no padding.
At its end a task empties its emptiest windows into the others until one is
left.  These leftovers, one short window per task, are merged the same way in
groups, and the very last one is cut into lengths that are powers of two.

Texts are read once, where they lie.  Only leftovers carry token ids on.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govtables.llm.tables import corpus_table
from govtables.session import checkpoint_dir

WINDOW_TOKENS = 1024
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
#: How this vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Its one special token, with the id after the last rank; read as such where it stands in a text.
SPECIAL = "<|endoftext|>"

#: Leftovers merged by one task: at most so many windows, none of them full.
_MERGED_TOGETHER = 4096
_ID_BYTES = 4
_encoders: dict[str, object] = {}


def byte_encoder(path: str):
    """The byte-level tokenizer whose ranks lie in ``path``, one per worker."""
    if path not in _encoders:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encoders[path] = tiktoken.Encoding(
            os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)}
        )
    return _encoders[path]


class Piece:
    """Ids of one document from ``start`` on, as little-endian 32-bit integers."""

    __slots__ = ("doc_id", "start", "ids", "doc_tokens")

    def __init__(self, doc_id, start: int, ids: bytes, doc_tokens: int):
        self.doc_id, self.start, self.ids, self.doc_tokens = doc_id, start, ids, doc_tokens

    def __len__(self) -> int:
        return len(self.ids) // _ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * _ID_BYTES
        head = Piece(self.doc_id, self.start, self.ids[:at], self.doc_tokens)
        return head, Piece(self.doc_id, self.start + length, self.ids[at:], self.doc_tokens)


class OpenWindows:
    """Windows of ``size`` tokens, at most ``most`` of them open at a time.

    Methods return the windows that became full, as lists of pieces.  Bit ``f``
    of a mask says whether a window with ``f`` free places is open, so the
    tightest fit is the lowest set bit at or above the length asked for.
    """

    def __init__(self, size: int, most: int):
        self.size, self.most, self.count = size, most, 0
        self._mask = 0
        self._by_free: dict[int, list[list[Piece]]] = {}

    def add(self, piece: Piece) -> list[list[Piece]]:
        full = []
        while len(piece) >= self.size:
            head, piece = piece.cut(self.size)
            full.append([head])
        while len(piece):
            fits = self._mask >> len(piece)
            if fits:
                free = len(piece) + (fits & -fits).bit_length() - 1
                window = self._take(free)
            elif self.count < self.most:
                free, window = self.size, []
            else:  # the fullest takes what it can and is closed
                free = (self._mask & -self._mask).bit_length() - 1
                head, piece = piece.cut(free)
                full.append([*self._take(free), head])
                continue
            window.append(piece)
            if free == len(piece):
                full.append(window)
            else:
                self._put(free - len(piece), window)
            break
        return full

    def merge(self) -> tuple[list[list[Piece]], list[Piece]]:
        """Empty windows into others until one is left, which is returned last."""
        full = []
        while self.count > 1:
            emptiest = self._take(self._mask.bit_length() - 1)
            self.most = self.count
            for piece in emptiest:
                self.most = max(1, min(self.most, self.count))
                full += self.add(piece)
        return full, self._take(self._mask.bit_length() - 1) if self.count else []

    def _put(self, free: int, window: list[Piece]) -> None:
        self._by_free.setdefault(free, []).append(window)
        self._mask |= 1 << free
        self.count += 1

    def _take(self, free: int) -> list[Piece]:
        window = self._by_free[free].pop()
        if not self._by_free[free]:
            self._mask ^= 1 << free
        self.count -= 1
        return window


def powers_of_two(window: list[Piece]) -> list[list[Piece]]:
    """``window`` cut into windows whose lengths are different powers of two, longest first."""
    cut = []
    left = sum(map(len, window))
    window = window[::-1]
    while left:
        room = 1 << left.bit_length() - 1
        left -= room
        cut.append([])
        while room:
            piece = window.pop()
            if len(piece) > room:
                piece, rest = piece.cut(room)
                window.append(rest)
            cut[-1].append(piece)
            room -= len(piece)
    return cut


class _Rows:
    """Collects the rows of finished windows of one task."""

    def __init__(self, level: int, schema: pa.Schema, keep_ids: bool):
        self._level, self._schema, self._keep_ids = level, schema, keep_ids
        self._rows: list[tuple] = []
        self._next: dict[int, int] = {}

    def close(self, part: int, windows: list[list[Piece]]) -> None:
        for window in windows:
            number = self._next[part] = self._next.get(part, -1) + 1
            self._write(part, window, (self._level << 60) + (part << 32) + number, self._keep_ids)

    def leave(self, part: int, window: list[Piece]) -> None:
        self._write(part, window, None, True)

    def _write(self, part: int, window: list[Piece], sequence: int | None, keep_ids: bool) -> None:
        offset = 0
        for p in window:
            ids = p.ids if keep_ids else None
            self._rows.append(
                (p.doc_id, p.start, len(p), zlib.crc32(p.ids), p.doc_tokens, sequence, offset, part, ids)
            )
            offset += len(p)

    def batches(self, least: int = 1) -> Iterator[pa.RecordBatch]:
        if len(self._rows) >= least:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*self._rows), self._schema)]
            self._rows = []
            yield pa.RecordBatch.from_arrays(columns, schema=self._schema)


def pack_windows(
    docs: DataFrame,
    tokenizer: str | None = None,
    tokens: int = WINDOW_TOKENS,
    open_windows: int = 256,
    id_column: str = "doc_id",
    keep_ids: bool = False,
) -> DataFrame:
    """Place the ids of every document of ``docs``, closed by the end id, in windows of ``tokens``.

    Returns a row per piece: the id column, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``
    (unique, not gapless), ``offset`` and, with ``keep_ids``, ``ids``.

    A null or empty text is its end id alone.  Rows that repeat an id, or have
    none, are packed one by one.  Other columns are ignored.  ``tokenizer`` is a
    file of ranks, by default from the folder in ``TOKENIZER_DIR``.
    """
    checkpoint_dir(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    key = docs.schema[id_column].dataType.simpleString()
    numbers = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "part"]
    schema = f"`{id_column}` {key}, {', '.join(f'{n} bigint' for n in numbers)}, ids binary"
    end = END_OF_DOCUMENT.to_bytes(_ID_BYTES, "little")

    def arrow_schema(key_type: pa.DataType) -> pa.Schema:
        return pa.schema([(id_column, key_type), *((n, pa.int64()) for n in numbers), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = byte_encoder(path), TaskContext.get().partitionId()
        windows, rows = OpenWindows(tokens, open_windows), None
        for batch in batches:
            rows = rows or _Rows(0, arrow_schema(batch.schema.field(0).type), keep_ids)
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                for doc_id, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                    text = text or ""
                    own = encoder.encode(text, allowed_special="all") if SPECIAL in text else encoder.encode_ordinary(text)
                    ids = array("I", own).tobytes() + end
                    rows.close(part, windows.add(Piece(doc_id, 0, ids, len(ids) // _ID_BYTES)))
                yield from rows.batches(10_000)
        if rows:
            full, last = windows.merge()
            rows.close(part, full)
            rows.leave(part, last)
            yield from rows.batches()

    def merge(level: int, final: bool):
        def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = part = windows = None

            def finish() -> None:
                full, last = windows.merge()
                rows.close(part, full)
                if final:
                    rows.close(part, powers_of_two(last))
                else:
                    rows.leave(part, last)

            for batch in batches:
                rows = rows or _Rows(level, arrow_schema(batch.schema.field(0).type), keep_ids)
                columns = (batch[n].to_pylist() for n in ("part", id_column, "start", "ids", "doc_tokens"))
                for own, *piece in zip(*columns):
                    if own != part:
                        if windows:
                            finish()
                        part, windows = own, OpenWindows(tokens, open_windows)
                    rows.close(part, windows.add(Piece(*piece)))
                yield from rows.batches(10_000)
            if windows:
                finish()
                yield from rows.batches()

        return merged

    packed = docs.select(id_column, "text").mapInArrow(read, schema).checkpoint()
    done, level = packed.where("sequence_id is not null"), 0
    while True:
        left = packed.where("sequence_id is null").withColumn("part", F.expr(f"part div {_MERGED_TOGETHER}"))
        most, level = left.agg(F.max("part")).first()[0], level + 1
        if most is None:
            break
        groups = left.repartition(most + 1, "part").sortWithinPartitions("part", F.desc("length"), id_column, "start", "ids_crc32")
        packed = groups.mapInArrow(merge(level, most == 0), schema).checkpoint()
        done = done.unionByName(packed.where("sequence_id is not null"))
    return done.drop("part", *[] if keep_ids else ["ids"])


def packed_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their places in windows of 1024 tokens."""
    return pack_windows(corpus_table(spark, root, "documents"))
