"""Remove passages of ``WINDOW`` words or more that an earlier document already has.

Every document is cut into non-overlapping blocks of ``BLOCK`` words, which are indexed by hash
and probed with the hash of every run of ``BLOCK`` words in the corpus.  A repeat of ``WINDOW``
words holds a whole block of either document, so blocks that something else hits are anchors of
all long repeats.  Around anchors, hits are extended: every window over an anchor is compared
across documents, which marks exactly the words inside maximal repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huurlens.llm.texts import map_batches, utf8_words

WINDOW = 50  # words
BLOCK = WINDOW // 2  # any WINDOW words in a row hold a whole block
KEPT = 40  # bits of a hash that look for candidates, which are compared in full later
FACTOR = np.uint64(0x9E3779B97F4A7C15)
PROBES = "bucket int, probes binary, blocks binary, owners array<long>, places array<int>"


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    from xxhash import xxh3_64_intdigest

    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words, by doubling shorter runs."""
    if len(hashes) < width:
        return hashes[:0]
    done, have, power, part = None, 0, FACTOR, hashes
    size = 1
    while True:
        if width & size:
            if done is None:
                done, have = part, size
            else:  # the runs found so far, followed by a run of ``size`` words
                n = len(hashes) - have - size + 1
                done, have = done[:n] + part[have : have + n] * _power(have), have + size
        if have == width:
            return (done ^ (done >> np.uint64(31))) * FACTOR
        part, power, size = part[:-size] + part[size:] * power, power * power, 2 * size


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(FACTOR), n, 1 << 64))


def _pack(ordered: np.ndarray) -> bytes:
    """Ascending numbers as steps, byte by byte of significance: the high bytes are zeros, which compress."""
    return np.diff(ordered, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def _cuts(ordered: np.ndarray, buckets: int) -> np.ndarray:
    """Where each of so many equal ranges of hashes starts."""
    return np.append(0, np.cumsum(np.bincount((ordered * np.uint64(buckets) >> np.uint64(KEPT)).astype(np.int64), minlength=buckets)))


def _probe(buckets: int):
    """Rolling hashes of a batch of texts by bucket, with owner and place of those that start a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes, blocks, owners, places = [], [], [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                runs = rolling(word_hashes(utf8_words(text)), BLOCK)
                probes.append(np.unique(runs))  # once for each document, so that no block is hit by its own
                blocks.append(runs[::BLOCK])
                owners.append(np.full(len(blocks[-1]), -1 if doc is None else doc))
                places.append(np.arange(0, len(runs), BLOCK, dtype=np.int32))
            short = np.sort(np.concatenate(probes) >> np.uint64(64 - KEPT))
            del probes
            blocks = np.concatenate(blocks) >> np.uint64(64 - KEPT)
            order = np.argsort(blocks)
            blocks, owner, place = blocks[order], np.concatenate(owners)[order], np.concatenate(places)[order]
            cuts, block_cuts = _cuts(short, buckets), _cuts(blocks, buckets)
            for b in np.flatnonzero(np.diff(cuts)).tolist():
                own = slice(block_cuts[b], block_cuts[b + 1])
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([b], pa.int32()), "probes": pa.array([_pack(short[cuts[b] : cuts[b + 1]])], pa.binary()),
                    "blocks": pa.array([_pack(blocks[own])], pa.binary()), "owners": pa.array([owner[own]], pa.list_(pa.int64())),
                    "places": pa.array([place[own]], pa.list_(pa.int32()))})

    return run


def _match(table: pa.Table) -> pa.Table:
    """Blocks of one bucket that more than one probe hits; the first is from the block's own document."""
    probes = np.sort(np.concatenate([_unpack(p) for p in table["probes"].to_pylist()]))
    blocks = np.concatenate([_unpack(b) for b in table["blocks"].to_pylist()])
    again = np.unique(probes[1:][probes[1:] == probes[:-1]])
    hit = np.isin(blocks, again)
    owners, places = table["owners"].combine_chunks().flatten().to_numpy(), table["places"].combine_chunks().flatten().to_numpy()
    return pa.table({"owner": owners[hit], "place": places[hit]})


def find_anchors(docs: DataFrame) -> DataFrame:
    """``owner`` and ``anchors``: the places of each document's blocks that also occur elsewhere."""
    buckets = min(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 << 16)
    probes = docs.select("doc_id", "text").mapInArrow(_probe(buckets), PROBES)
    hits = probes.groupBy("bucket").applyInArrow(_match, "owner long, place int")
    return hits.groupBy("owner").agg(F.collect_set("place").alias("anchors"))


def repeated_windows(texts: DataFrame) -> DataFrame:
    """``owner`` and ``starts`` of the windows that also start in a document with a smaller id.

    ``texts`` has ``doc_id``, ``text`` and ``anchors``; only windows over an anchor are compared.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, anchors in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "anchors"))):
                if anchors and doc is not None:
                    runs = rolling(word_hashes(utf8_words(text)), WINDOW)
                    near = np.zeros(len(runs) + BLOCK + 1, np.int32)
                    at = np.array(anchors)
                    np.add.at(near, np.minimum(np.maximum(at - BLOCK, 0), len(runs)), 1)
                    np.add.at(near, np.minimum(at + 1, len(runs)), -1)
                    start = np.flatnonzero(np.cumsum(near[: len(runs)]) > 0).astype(np.int32)
                    if len(start):
                        span, first = np.unique(runs[start].view(np.int64), return_inverse=True)
                        order = np.argsort(first, kind="stable")
                        offsets = np.append(0, np.cumsum(np.bincount(first))).astype(np.int32)
                        yield pa.RecordBatch.from_pydict({
                            "owner": pa.array(np.full(len(span), doc)), "span": pa.array(span),
                            "starts": pa.ListArray.from_arrays(pa.array(offsets), pa.array(start[order]))})

    spans = texts.mapInArrow(windows, "owner long, span long, starts array<int>")
    first = spans.groupBy(F.col("span").alias("known")).agg(F.min("owner").alias("first"))
    later = spans.join(first, F.col("span") == F.col("known")).where("owner > first")
    return later.groupBy("owner").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words, joined by one space.

    A word goes when a window over it also starts in a document with a smaller id; rows with
    the same id never remove each other's words.  Rows without an id keep all of theirs.
    """
    rows = docs.select("doc_id", "text")
    anchors = find_anchors(rows)
    anchored = rows.join(anchors, F.col("doc_id") == F.col("owner"), "left").select("doc_id", "text", "anchors")
    found = repeated_windows(anchored)
    marked = rows.join(found, F.col("doc_id") == F.col("owner"), "left").select("doc_id", "text", "starts")

    def cut(batch: pa.RecordBatch) -> dict:
        sizes, removed, kept = [], [], []
        for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist()):
            words = utf8_words(text)
            sizes.append(len(words))
            if starts:
                change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(np.array(starts) + WINDOW, minlength=len(words) + 1)
                stay = np.cumsum(change)[: len(words)] == 0
                words = [w for w, s in zip(words, stay.tolist()) if s]
            removed.append(sizes[-1] - len(words))
            kept.append(b" ".join(words).decode("utf-8"))
        return {"doc_id": batch.column("doc_id"), "n_words": sizes, "n_removed": removed, "kept": kept}

    return map_batches(marked, cut, "doc_id long, n_words long, n_removed long, kept string")


def digest(text: str) -> str:
    """Lower-case hex SHA-256 of a text's UTF-8 bytes."""
    return hashlib.sha256(text.encode("utf-8")).hexdigest()
