"""Packing tokenised documents into training sequences of a fixed length.

Documents become token ids, those longer than a sequence are cut, and the
pieces are placed by *bounded-space online best-fit*: a task keeps at most
``open_bins`` unfinished sequences in a bitset keyed by free space, puts each
arriving piece where it leaves the least room, and closes the fullest sequence
when it would otherwise hold too many.

Pieces are dealt at random to groups of about ``group_pieces`` and arrive
longest first, so every group is packed alone and the only loss beyond
best-fit is the last sequence of each group.  Only the slim piece rows are
shuffled, never texts or ids.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govtables.llm.tables import corpus_table
from govtables.session import checkpoint_dir

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"

#: How a vocabulary file must prepare texts for ``_closed_words`` to do the same.
_PREPARATION = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
}
_WORD_END = "</w>"
_encoders: dict[str, "_TokenIds"] = {}


class _TokenIds:
    """Token ids of whole texts, as little-endian 32-bit integers.

    Where the vocabulary file allows it, ``tiktoken`` merges the bytes of each
    word, with a space for the mark at its end.  That gives the ids of
    ``tokenizers`` in a fraction of the time and keeps no table of words.
    Texts with special tokens or rare characters are left to ``tokenizers``.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self._path = path
        self._special = [token["content"] for token in settings["added_tokens"]]
        self._merges = _byte_merges(settings)

    @cached_property
    def _tokenizer(self):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self._path)

    def encode(self, text: str) -> bytes:
        plain = self._merges and not any(token in text for token in self._special)
        words = _closed_words(text) if plain else None
        if words is None:
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self._merges.encode_ordinary(words)).tobytes()


def _byte_merges(settings: dict):
    """The merges of a vocabulary file for words closed by a space, or None if it works in another way."""
    model = settings["model"]
    if model.get("end_of_word_suffix") != _WORD_END or any(settings[k] != v for k, v in _PREPARATION.items()):
        return None
    vocabulary = model["vocab"]
    # single bytes come first, open and closed; then every merge must have the next id, as ids tell what is merged first
    if [vocabulary.get("".join(pair)) for pair in model["merges"]] != [*range(512, len(vocabulary))]:
        return None
    import tiktoken

    # the file writes bytes that aren't printable as the characters from 256 on
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {}
    for token, rank in vocabulary.items():
        open_part = token.removesuffix(_WORD_END)
        ranks[bytes(map(byte_of.get, open_part)) + b" " * (open_part != token)] = rank
    return tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})


def _characters(category: str) -> str:
    """The characters of a Unicode category up to U+FFFF, as ranges for a pattern."""
    codes = (c for c in range(0x10000) if unicodedata.category(chr(c)).startswith(category))
    runs = ([c for _, c in run] for _, run in groupby(enumerate(codes), lambda pair: pair[1] - pair[0]))
    return "".join(f"\\u{run[0]:04x}-\\u{run[-1]:04x}" for run in runs)


@cache
def _patterns() -> tuple[re.Pattern, re.Pattern, re.Pattern]:
    """White space but the space; what isn't a word of letters; characters whose kind depends on the version of Unicode."""
    letters, numbers = _characters("L"), _characters("N")
    ending = "(?<=')(?:s|t|re|ve|m|ll|d)"
    return (
        re.compile(r"[^\S\x1c-\x1f ]"),
        re.compile(f"[^ {letters}](?:{ending}|(?<![{numbers}])[^ {letters}{numbers}]*|)"),
        # beyond U+FFFF only pictographs are sure to be neither letters nor numbers
        re.compile(f"[{_characters('Cn')}\U00010000-\U0001f2ff\U0001fb00-\U0010ffff]"),
    )


def _closed_words(text: str) -> str | None:
    """``text`` in lower case with a space after each word, number and run of punctuation; None if it has rare characters."""
    white, apart, rare = _patterns()
    if not text.isascii():
        text = unicodedata.normalize("NFC", text)
        if rare.search(text):
            return None
        text = text.replace("\u03a3", "\u03c3")  # lower() would give a sigma at the end of a word its other form
    return apart.sub(r" \g<0> ", white.sub(" ", text).lower()) + " "


def tokenize_pieces(
    docs: DataFrame,
    tokenizer: str,
    tokens: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    keep_ids: bool = False,
) -> DataFrame:
    """Cut each document's ids, closed by the end id, into pieces of at most ``tokens``.

    Returns the id column, ``piece`` (from 0), ``start`` (ids before it),
    ``length``, ``ids_crc32`` and, with ``keep_ids``, the ids themselves as
    little-endian 32-bit integers.  A null or empty text is one piece holding
    only the end id; rows that repeat an id are cut one by one.
    """
    names = ["piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * keep_ids
    schema = f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, piece int, start bigint, "
    schema += "length bigint, ids_crc32 bigint" + ", ids binary" * keep_ids
    step = 4 * tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = _TokenIds(tokenizer)
        encoder = _encoders[tokenizer]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, source = [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    ids = encoder.encode(text or "") + END_OF_DOCUMENT.to_bytes(4, "little")
                    for piece, begin in enumerate(range(0, len(ids), step)):
                        own = ids[begin : begin + step]
                        rows.append((piece, begin // 4, len(own) // 4, zlib.crc32(own), own))
                        source.append(i)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                keys = part.column(0).take(pa.array(source))
                yield pa.RecordBatch.from_arrays([keys, *columns], [id_column, *names])

    return docs.select(id_column, "text").mapInArrow(cut, schema)


class OpenBins:
    """At most ``most`` unfinished sequences, found by free space.

    Bit ``f`` of a mask says whether a sequence with ``f`` free places is open,
    so the tightest fit is the lowest set bit at or above the length asked for.
    """

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self._mask = 0
        self._open: dict[int, list[int]] = {}
        self._count = 0
        self._next = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``length``, and its place there."""
        fits = self._mask >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            own = self._take(free)
        else:
            if self._count == self.most:
                self._take((self._mask & -self._mask).bit_length() - 1)  # the fullest is closed
            free, own = self.size, self._next
            self._next += 1
        left = free - length
        if left:
            self._open.setdefault(left, []).append(own)
            self._mask |= 1 << left
            self._count += 1
        return own, self.size - free

    def _take(self, free: int) -> int:
        own = self._open[free].pop()
        if not self._open[free]:
            self._mask ^= 1 << free
        self._count -= 1
        return own


def pack(
    pieces: DataFrame,
    order: list[str],
    tokens: int = SEQUENCE_TOKENS,
    open_bins: int = 16_384,
    group_pieces: int = 100_000,
) -> DataFrame:
    """Give each row of ``pieces`` a ``sequence_id`` and its ``offset`` there.

    ``length`` must lie between 1 and ``tokens``; ``order`` names columns that
    settle the order of equal lengths.  Sequence ids are unique, not gapless.
    The input is read twice, so pass a checkpointed table.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    fields = pieces.schema.fields

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, group = None, None
        for batch in batches:
            sequences, offsets = [], []
            for own, length in zip(batch["__group"].to_pylist(), batch["length"].to_pylist()):
                if own != group:
                    bins, group = OpenBins(tokens, open_bins), own
                sequence, offset = bins.place(length)
                sequences.append((own << 32) + sequence)
                offsets.append(offset)
            kept = [batch[f.name] for f in fields]
            placed = [pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())]
            yield pa.RecordBatch.from_arrays(kept + placed, [f.name for f in fields] + ["sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return (
        pieces.withColumn("__group", F.pmod(F.xxhash64(*order), F.lit(groups)))
        .repartition(groups, "__group")
        .sortWithinPartitions("__group", F.desc("length"), *order)
        .mapInArrow(fill, f"{schema}, sequence_id bigint, offset bigint")
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` and place every piece; see ``tokenize_pieces`` and ``pack``."""
    checkpoint_dir(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_pieces(docs, path, keep_ids=keep_ids).checkpoint()
    return pack(pieces, ["doc_id", "piece", "ids_crc32"])


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 4096 tokens."""
    return pack_documents(corpus_table(spark, root, "documents"))
