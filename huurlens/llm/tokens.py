"""Token ids of a corpus in patched frame-of-reference blocks.

The ids of all documents form one stream in order of ``doc_id``.  Of every ``BLOCK`` ids the
smallest is subtracted and the rest packed at a width that fits most of them; the high bits of
the others go to an exception list.  An index says where each block starts.  Segments of the
stream are rows of a Parquet table, so any store that Spark can reach holds the files.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1024  # ids
COVERED = 0.99  # share of a block's ids that its width must fit
END = 2  # id after each document
CACHE = 500_000  # words whose ids a task remembers
SIGNS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"  # end a word's letters for this tokenizer
PART = 2048  # texts in a segment at most, which bounds what a task holds to write or read one
TEXTS = 512  # texts that are split into words at a time
RUN = 256  # new words that the tokenizer gets at a time
SPAN = 256  # blocks whose bits are spread out at a time, which takes 16 bytes or more for each id
FILE = "word_bpe_49k.json"
SEGMENT = "shard int, segment int, n_tokens long, payload binary, block_starts binary, doc_ids array<long>, lengths array<long>"


def _same_width(widths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Places of blocks packed at one width, at most ``SPAN`` at a time."""
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        for at in range(0, len(rows), SPAN):
            yield width, rows[at : at + SPAN]


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Blocks of ids as bytes, and the byte at which each block starts (little-endian 64-bit).

    A block is: its minimum (4 bytes), width and number of exceptions (2 bytes each), places
    (2 bytes each) and high bits (4 bytes each) of the exceptions, then the packed low bits.
    """
    n = len(values)
    full = np.append(values, np.full(-n % BLOCK, values[-1] if n else 0)).astype(np.uint32).reshape(-1, BLOCK)
    least = full.min(1)
    rest = full - least[:, None]
    widths = np.frexp(np.partition(rest, int(COVERED * BLOCK), axis=1)[:, int(COVERED * BLOCK)].astype(float))[1]
    wide = rest.max(1) >> widths.astype(np.uint32) > 0
    out: list[bytes] = [b""] * len(full)
    for width, rows in _same_width(widths):
        low = rest[rows] & np.uint32((1 << width) - 1)
        size = 2 if width <= 16 else 4
        packed = low.astype(f">u{size}").view(np.uint8)
        if width < 8 * size:
            planes = np.unpackbits(packed.reshape(len(rows), BLOCK, size), axis=2)[:, :, 8 * size - width :]
            packed = np.packbits(planes.reshape(len(rows), -1), axis=1)
        for k, row in enumerate(rows.tolist()):
            over = np.flatnonzero(rest[row] >> np.uint32(width)) if wide[row] else rest[row][:0]
            head = least[row].tobytes() + np.array([width, len(over)], "<u2").tobytes()
            out[row] = head + over.astype("<u2").tobytes() + (rest[row][over] >> np.uint32(width)).astype("<u4").tobytes() + packed[k].tobytes()
    starts = np.cumsum([0, *map(len, out[:-1])]) if out else np.empty(0)
    return b"".join(out), starts.astype("<i8").tobytes()


def unpack(payload: bytes, block_starts: bytes, n: int, first: int = 0) -> np.ndarray:
    """``n`` ids from the start of block ``first`` on, as unsigned 32-bit integers."""
    starts = np.frombuffer(block_starts, "<i8")[first : first - (-n // BLOCK)]
    raw = np.frombuffer(payload, np.uint8)
    heads = raw[starts[:, None] + np.arange(8)].copy()
    least, (widths, over) = heads[:, :4].copy().view("<u4")[:, 0], heads[:, 4:].copy().view("<u2").T
    out = np.empty((len(starts), BLOCK), np.uint32)
    for width, rows in _same_width(widths):
        size = 2 if width <= 16 else 4
        begin = starts[rows] + 8 + 6 * over[rows].astype(np.int64)
        body = np.concatenate([raw[at : at + BLOCK * width // 8] for at in begin.tolist()]).reshape(len(rows), -1)
        if width < 8 * size:
            planes = np.zeros((len(rows), BLOCK, 8 * size), np.uint8)
            planes[:, :, 8 * size - width :] = np.unpackbits(body, axis=1).reshape(len(rows), BLOCK, width)
            body = np.packbits(planes, axis=2).reshape(len(rows), -1)
        out[rows] = body.view(f">u{size}")
    for row in np.flatnonzero(over).tolist():
        at, size = int(starts[row]) + 8, int(over[row])
        places = raw[at : at + 2 * size].copy().view("<u2")
        out[row, places] |= raw[at + 2 * size : at + 6 * size].copy().view("<u4") << np.uint32(widths[row])
    return (out + least[:, None]).reshape(-1)[:n]


class WordPlaces(dict):
    """Numbers words as they are first looked up, and lists those that are new."""

    def __init__(self) -> None:
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        self.fresh.append(word)
        return place


class WordEncoder:
    """Encodes texts word by word with a ``tokenizers`` file, remembering words.

    This tokenizer ignores case and never joins across white space, so a text's ids are those
    of its words in lower case.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_file(path)
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)  # ids that end a piece
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        """Start over with one entry: a space stands for the end of a document."""
        self.places = WordPlaces()
        self.places[b" "] = 0
        self.ids = np.full(1 << 16, END, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.used = 1
        self.starts, self.sizes = np.zeros(1 << 16, np.int64), np.ones(1 << 16, np.int64)

    def _learn(self) -> None:
        """Add the ids of new words; letters and the signs behind them are words of their own here."""
        joined, letters, mixed = [], [], []
        for word in self.places.fresh:  # grows while stems are looked up
            text = word.decode("utf-8")
            stem = text.rstrip(SIGNS)
            if 0 < len(stem) < len(text) and stem.isalpha():
                joined.append((self.places[word], self.places[stem.encode()], self.places[text[len(stem) :].encode()]))
            else:
                (letters if text.isalpha() else mixed).append((self.places[word], text))
        self.places.fresh.clear()
        while len(self.places) > len(self.starts):
            self.starts, self.sizes = np.append(self.starts, self.starts), np.append(self.sizes, self.sizes)
        for words in (letters, mixed):
            for first in range(0, len(words), RUN):
                places, part = zip(*words[first : first + RUN])
                self._add(np.array(places), *(self._letter_ids(part) if words is letters else self._word_ids(part)))
        if joined:
            whole, stems, tails = np.array(joined).T
            both = np.stack([stems, tails], axis=1).ravel()
            self._add(whole, self._gather(both), self.sizes[both].reshape(-1, 2).sum(1))

    def _letter_ids(self, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words of letters in a row, and how many each has.

        Such a word is one piece, so the ids of all words together tell where each ends.  A few
        letters are taken apart by the tokenizer; there are more pieces than words then.
        """
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids)
        ends = np.flatnonzero(self.last[ids])
        return (ids, np.diff(ends, prepend=-1)) if len(ends) == len(words) else self._word_ids(words)

    def _word_ids(self, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of any words in a row, and how many each has."""
        coded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        return np.array(coded.ids, np.int64), np.bincount(np.array(coded.word_ids, np.int64), minlength=len(words))

    def _add(self, places: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        while self.used + len(ids) > len(self.ids):
            self.ids = np.append(self.ids, np.empty_like(self.ids))
        self.ids[self.used : self.used + len(ids)] = ids
        self.starts[places], self.sizes[places] = self.used + np.cumsum(sizes) - sizes, sizes
        self.used += len(ids)

    def _gather(self, places: np.ndarray) -> np.ndarray:
        """The ids of these words in a row."""
        sizes = self.sizes[places]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[places] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, each text's followed by ``END``, and how many each text has."""
        parts = [self._encode(texts[at : at + TEXTS]) for at in range(0, len(texts), TEXTS)]
        return tuple(np.concatenate(p) for p in zip(*parts)) if parts else (self.ids[:0], self.starts[:0])

    def _encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.places) > CACHE:
            self.forget()
        split = [[*(t or "").encode("utf-8", "replace").lower().split(), b" "] for t in texts]
        sizes = np.array([len(words) for words in split], np.int64)
        place = np.fromiter(map(self.places.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
        self._learn()
        ends = np.cumsum(self.sizes[place])
        return self._gather(place), np.diff(ends[np.cumsum(sizes) - 1], prepend=0)


@lru_cache(1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(path)


def write_tokens(docs: DataFrame, output: str, tokenizer: str, as_stored: bool = False) -> None:
    """Write the ids of all texts to ``output`` in order of ``doc_id``; equal ids go by text.

    With ``as_stored``, texts stay in the stretches in which the files of ``docs`` hold them.
    A null text has only the end id.  ``tokenizer`` is the path of a ``tokenizers`` file that
    every executor can read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        parts = (b.slice(at, PART) for b in batches for at in range(0, b.num_rows, PART))
        for segment, batch in enumerate(parts):
            ids, lengths = encoder.encode(batch.column("text").to_pylist())
            payload, starts = pack(ids)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()), "segment": pa.array([segment], pa.int32()),
                "n_tokens": pa.array([len(ids)], pa.int64()), "payload": pa.array([payload], pa.binary()),
                "block_starts": pa.array([starts], pa.binary()), "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "lengths": pa.array([lengths.tolist()], pa.list_(pa.int64()))})

    ordered = docs.select("doc_id", "text")
    if not as_stored:
        ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SEGMENT).write.option("compression", "none").parquet(output)


def read_tokens(segments: DataFrame) -> DataFrame:
    """Each document's ``doc_id``, ``start`` in the stream, ``n_tokens`` and ``ids_crc32``, decoded from the files."""
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select(F.col("shard").alias("of"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.select("shard", "segment", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("before"))
    starts = starts.join(shards, F.col("shard") == F.col("of")).select(
        F.col("shard").alias("in_shard"), F.col("segment").alias("in_segment"), (F.col("shard_start") + F.col("before")).alias("base"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = {name: batch.column(name)[row] for name in batch.schema.names}.__getitem__
                lengths = get("lengths").values.to_numpy()
                ends = np.cumsum(lengths)
                ids = unpack(get("payload").as_py(), get("block_starts").as_py(), int(ends[-1])).astype("<u4").tobytes()
                sums = [zlib.crc32(ids[4 * (end - n) : 4 * end]) for end, n in zip(ends.tolist(), lengths.tolist())]
                same = np.ones(len(ends), np.int32)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array(same * get("shard").as_py()), "segment": pa.array(same * get("segment").as_py()),
                    "doc_id": get("doc_ids").values, "offset": pa.array(ends - lengths), "n_tokens": pa.array(lengths), "ids_crc32": pa.array(sums, pa.int64())})

    rows = segments.select("shard", "segment", "payload", "block_starts", "doc_ids", "lengths").mapInArrow(
        decode, "shard int, segment int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    placed = rows.join(starts, (F.col("shard") == F.col("in_shard")) & (F.col("segment") == F.col("in_segment")))
    return placed.select("doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], FILE)
