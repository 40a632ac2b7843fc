"""Remove passages of a fixed length that occur more than once in a corpus.

Suffixes are told apart at growing lengths, and what is unique at one length is dropped
before the next. Ranks are 64-bit names made from the strings themselves, so that equal
strings have equal ranks in every task.

1. Every string of the full length has one marked place: its least short string. Spark
   sorts the short strings at marked places; most are unique and end here.
2. Strings that share a marked place lie side by side and make one stretch. A stretch
   that occurs again as a whole is repeated throughout.
3. Only where a stretch differs from others with the same short string are the names of
   its full-length strings compared one by one, in bins of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlayer.llm.arrow_batches import in_pieces
from martlayer.llm.shingles import LETTER_CODES, mixed, powers
from martlayer.operators.materialize import checkpointed
from martlayer.sources.tables import read_table

LENGTH = 400
BLOCK_BYTES = 1 << 20
BIN_NAMES = 1 << 20
PLACE_BITS = np.uint64(28)


class Names:
    """Names of all substrings of some bytes: equal strings have equal names."""

    def __init__(self, letters: np.ndarray):
        up, self.down = powers(1 << max(len(letters), 1).bit_length())
        self.upto = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(LETTER_CODES[letters] * up[:len(letters)], out=self.upto[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.upto[ends] - self.upto[starts]) * self.down[starts])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values side by side."""
    blocks = np.append(values, np.full(-len(values) % width, ~np.uint64(0))).reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:len(values) - width + 1], onward[width - 1:len(values)])


def stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Stretches of string starts that share a marked place.

    Gives for each: the text's row, first and last start in it, the name of the short
    string at the marked place, and the name of the stretch with all its strings.
    """
    short = length // 4
    letters = np.frombuffer(b"".join(texts), np.uint8)
    if len(letters) < length:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    names = Names(letters)
    places = np.arange(len(letters) - short + 1)
    grams = names(places, places + short)
    least = sliding_least(grams >> PLACE_BITS << PLACE_BITS | places.astype(np.uint64), length - short + 1)
    marked = (least & (np.uint64(1) << PLACE_BITS) - np.uint64(1)).astype(np.int64)
    ends = np.cumsum([len(t) for t in texts])
    inside = np.ones(len(marked), bool)
    for end in ends[:-1]:
        inside[max(end - length + 1, 0):end] = False
    starts = np.flatnonzero(inside)
    if not len(starts):
        return stretches([], length)
    marked = marked[starts]
    new = np.flatnonzero(np.diff(marked, prepend=-1) | (np.diff(starts, prepend=-2) != 1))
    first, last, at = starts[new], starts[np.append(new[1:], len(starts)) - 1], marked[new]
    rows = np.searchsorted(ends, first, "right")
    shape = ((at - first) << 20 | last - first).astype(np.uint64)
    offset = ends[rows] - np.array([len(t) for t in texts])[rows]
    return rows, first - offset, last - offset, grams[at], mixed(names(first, last + length) + mixed(shape))


def packed(batch: pa.RecordBatch, texts: list[bytes]) -> list[pa.Array]:
    """Columns that tell a document's row again: its doc_id and 64 bits of its text's digest."""
    keys = [int.from_bytes(hashlib.sha256(t).digest()[:8], "big", signed=True) for t in texts]
    return [batch.column("doc_id"), pa.array(keys, pa.int64())]


def texts_of(batch: pa.RecordBatch) -> list[bytes]:
    return [(t or "").encode() for t in batch.column("text").to_pylist()]


@lru_cache(maxsize=1)
def codec() -> pa.Codec:
    return pa.Codec("zstd", 1)


def compressed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``size`` and ``body``, the text's bytes made small for the shuffle."""
    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text", BLOCK_BYTES):
            texts = texts_of(batch)
            yield pa.RecordBatch.from_arrays(
                [*packed(batch, texts), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([codec().compress(t, asbytes=True) for t in texts], pa.binary())],
                names=["doc_id", "text_key", "size", "body"])

    return docs.select("doc_id", "text").mapInArrow(shrink, f"doc_id {id_type(docs)}, text_key long, size long, body binary")


def restored(batch: pa.RecordBatch) -> list[bytes]:
    return [codec().decompress(b, s, asbytes=True) if s else b""
            for b, s in zip(batch.column("body").to_pylist(), batch.column("size").to_pylist())]


def id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def with_spans(bodies: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join documents with what is known of their stretches, gathered by document."""
    known = spans.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct(
        *[c for c in spans.columns if c not in ("doc_id", "text_key")])).alias("spans"))
    known = known.withColumnsRenamed({"doc_id": "own_id", "text_key": "own_key"})
    return bodies.join(known, bodies["doc_id"].eqNullSafe(known["own_id"]) & (bodies["text_key"] == known["own_key"]),
                       how).drop("own_id", "own_key")


def known_stretches(docs: DataFrame, length: int) -> DataFrame:
    """Stretches whose short string occurs again: ``doc_id``, ``text_key``, ``first``, ``last``,
    ``settled`` (the stretch occurs again as a whole) and ``named`` (its strings are to be compared)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text", BLOCK_BYTES):
            texts = texts_of(batch)
            rows, first, last, grams, whole = stretches(texts, length)
            ids, keys = (c.take(pa.array(rows)) for c in packed(batch, texts))
            yield pa.RecordBatch.from_arrays(
                [ids, keys, pa.array(first, pa.int32()), pa.array(last, pa.int32()),
                 *[pa.array(x.view(np.int64)) for x in (grams, whole)]],
                names=["doc_id", "text_key", "first", "last", "gram", "whole"])

    found = checkpointed(docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {id_type(docs)}, text_key long, first int, last int, gram long, whole long"), "stretches")
    own = F.xxhash64("doc_id", "text_key", "first")
    kinds = found.groupBy("gram", "whole").agg(F.count("*").alias("copies"), F.min(own).alias("speaker"))
    shared = (kinds.groupBy("gram").agg(F.sum("copies").alias("n"), F.bool_or(F.col("copies") == 1).alias("open"))
              .where("n > 1"))
    states = kinds.join(shared, "gram").select("whole", (F.col("copies") > 1).alias("settled"), "open", "speaker")
    # Of equal stretches one speaks for all when others are compared with them.
    return found.join(states, "whole").select(
        "doc_id", "text_key", "first", "last", "settled",
        (F.col("open") & (own == F.col("speaker"))).alias("named"))


def runs(starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, first and last of the starts that follow each other in a row."""
    new = np.flatnonzero((np.diff(starts, prepend=-9) != 1) | (np.diff(rows, prepend=-1) != 0))
    return rows[new], starts[new], starts[np.append(new[1:], len(starts))[:len(new)] - 1]


def repeated(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which names occur again, and which are the first of their kind."""
    order = np.argsort(names, kind="stable")
    same = names[order][1:] == names[order][:-1]
    again, first = np.zeros(len(names), bool), np.ones(len(names), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    first[order[1:][same]] = False
    return again, first


def compared(docs: DataFrame, known: DataFrame, length: int) -> DataFrame:
    """Runs of starts (``first``, ``last``) of repeated strings in stretches that are not settled.

    Strings that occur again within a piece of the corpus are settled there, and one of them
    stands for all when pieces are compared. Names are dealt into bins, and a piece sends one
    row per bin: what is sent grows with the strings, and a common one is sent once per piece.
    """
    asked = known.where("named or not settled")
    bins = (asked.select(F.sum(F.col("last") - F.col("first") + 1)).first()[0] or 0) // BIN_NAMES + 16
    id_name = id_type(docs)
    packed_type = (f"bin int, doc_ids array<{id_name}>, text_keys array<long>, counts binary, starts binary, "
                   "names binary, settled binary, lasts binary")

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "body", BLOCK_BYTES // 2):
            ids, keys = batch.column("doc_id").to_pylist(), batch.column("text_key").to_pylist()
            found, places, owners, settled = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [], []
            for row, (text, spans) in enumerate(zip(restored(batch), batch.column("spans").to_pylist())):
                names = Names(np.frombuffer(text, np.uint8))
                for s in spans:
                    places.append(np.arange(s["first"], s["last"] + 1))
                    found.append(names(places[-1], places[-1] + length))
                    owners.append(row)
                    settled.append(s["settled"])
            names, starts = np.concatenate(found), np.concatenate(places).astype(np.int32)
            sizes = [len(p) for p in places[1:]]
            owners, settled = np.repeat(np.array(owners, np.int32), sizes), np.repeat(np.array(settled, bool), sizes)
            again, first = repeated(names)
            here = again & ~settled
            own, begin, end = runs(starts[here], owners[here])
            out = [(keys[0] % bins if keys else 0, own, begin, names[:0], settled[:0], end)]
            settled = (settled | again)[first]
            names, starts, owners = names[first], starts[first], owners[first]
            part = names % np.uint64(bins)
            order = np.argsort(part, kind="stable")
            for chosen in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                if len(chosen):
                    out.append((int(part[chosen[0]]), owners[chosen], starts[chosen], names[chosen], settled[chosen], starts[:0]))
            columns: list[list] = [[] for _ in range(8)]
            for number, own, *values in out:
                owning, counts = np.unique(own, return_counts=True)  # in the order of the starts
                for column, value in zip(columns, (number, [ids[r] for r in owning], [keys[r] for r in owning],
                                                   counts.astype(np.int32).tobytes(), *[v.tobytes() for v in values])):
                    column.append(value)
            kinds = [pa.int32(), pa.list_(batch.schema.field("doc_id").type), pa.list_(pa.int64()), *[pa.binary()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             names=["bin", "doc_ids", "text_keys", "counts", "starts", "names", "settled", "lasts"])

    def compare(table: pa.Table) -> pa.Table:
        def joined(column: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)

        counts, starts, names = (joined(c, t) for c, t in (("counts", np.int32), ("starts", np.int32), ("names", np.uint64)))
        owners = np.repeat(np.arange(len(counts)), counts)
        named = np.repeat(*[pc.binary_length(table.column(c)).to_numpy() // n for c, n in (("names", 8), ("starts", 4))]) > 0
        again = repeated(names)[0] & ~joined("settled", bool)
        own, first, last = runs(starts[named][again], owners[named][again])
        who = pa.array(np.concatenate([owners[~named], own]), pa.int64())
        ids, keys = (pc.list_flatten(table.column(c)).take(who) for c in ("doc_ids", "text_keys"))
        return pa.table({"doc_id": ids, "text_key": keys, "first": np.concatenate([starts[~named], first]).astype(np.int32),
                         "last": np.concatenate([joined("lasts", np.int32), last]).astype(np.int32)})

    return (with_spans(compressed(docs), asked.select("doc_id", "text_key", "first", "last", "settled"), "inner")
            .mapInArrow(name, packed_type).groupBy("bin")
            .applyInArrow(compare, f"doc_id {id_name}, text_key long, first int, last int"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (array of start and end in UTF-8 bytes) and ``kept``,
    the remaining bytes, for every document.

    A byte goes if a string of ``length`` bytes that holds it also starts anywhere else,
    in the same text or another; overlaps count. Null texts are empty. Every row has a
    row; a text that comes twice loses all its strings of that length in both.
    """
    known = checkpointed(known_stretches(docs, length), "known-stretches")
    runs = compared(docs, known, length).unionByName(known.where("settled").select("doc_id", "text_key", "first", "last"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "body", BLOCK_BYTES // 2):
            removed, kept = [], []
            for text, spans in zip(restored(batch), batch.column("spans").to_pylist()):
                gone: list[dict] = []
                for first, last in sorted((s["first"], s["last"]) for s in spans or []):
                    if gone and first <= gone[-1]["end"]:
                        gone[-1]["end"] = max(gone[-1]["end"], last + length)
                    else:
                        gone.append({"start": first, "end": last + length})
                cuts = [0, *[x for g in gone for x in (g["start"], g["end"])], len(text)]
                removed.append(gone)
                kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
            span = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("size"), pa.array(removed, span),
                                              pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    return with_spans(compressed(docs), runs, "left").mapInArrow(
        cut, f"doc_id {id_type(docs)}, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages of 400 bytes take from every document."""
    cut = without_repeats(read_table(spark, data_dir, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
