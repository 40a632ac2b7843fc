"""Encode texts with a SentencePiece BPE model and decode them again, by a prefix table.

Merging pairs by score gives every prefix of a text one encoding, so one last token.
The table holds that token for each prefix. An automaton names the pieces that end at
a position; the one that is right is the one that stays apart from the last token of
the prefix before it when the two are merged on their own. Ids are then read off
backwards from the end. No merge queue runs over the text.

Texts fall into words that no piece spans, and most words recur, so each worker keeps
the ids of the words it has met, up to a fixed number.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from martlayer.llm.arrow_batches import in_pieces
from martlayer.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
KNOWN_WORDS = 600_000
KNOWN_PAIRS = 2_000_000
PIECE_BYTES = 1 << 19
LETTER, MARK = "A-Za-zÀ-ÖØ-öø-ɏ", ".,;:|!?"


class Merges(dict):
    """Whether two tokens side by side are what their joined text encodes to.

    Keys are ``left << 32 | right``; left 0 asks for the right token alone.
    """

    def __init__(self, pieces: dict[int, str], scores: dict[str, float]):
        super().__init__()
        self.pieces, self.scores = pieces, scores

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging: best score first, leftmost among equals."""
        parts, score = list(text), self.scores.get
        gain = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while gain and (best := max(gain)) > -np.inf:
            k = gain.index(best)
            parts[k] += parts.pop(k + 1)
            del gain[k]
            if k < len(gain):
                gain[k] = score(parts[k] + parts[k + 1], -np.inf)
            if k:
                gain[k - 1] = score(parts[k - 1] + parts[k], -np.inf)
        return parts

    def __missing__(self, key: int) -> bool:
        if len(self) >= KNOWN_PAIRS:
            self.clear()
        pair = [self.pieces[i] for i in (key >> 32, key & 0xFFFFFFFF) if i]
        self[key] = apart = self.merged("".join(pair)) == pair
        return apart


class PieceTable(dict):
    """Encoder and decoder of one model; as a dict it maps a word to its ids as int32 bytes.

    A word stands for itself after a space, or, if it starts with a line end, for itself.
    """

    def __init__(self, model: bytes):
        super().__init__()
        source = SentencePieceProcessor(model_proto=model)
        ids = range(source.vocab_size())
        self.byte_ids = {int(source.id_to_piece(i)[3:5], 16): i for i in ids if source.is_byte(i)}
        self.piece = {i: source.id_to_piece(i) for i in ids
                      if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i))}
        self.size = {i: len(p) for i, p in self.piece.items()}
        self.apart = Merges(self.piece, {p: source.get_score(i) for i, p in self.piece.items()})
        self.ends = ahocorasick.Automaton()
        for i, p in self.piece.items():
            self.ends.add_word(p, i)
        self.ends.make_automaton()
        self.unknown = re.compile("([^" + re.escape("".join(p for p in self.piece.values() if len(p) == 1)) + "])")
        # Texts may be cut where no piece spans the cut: before white space, and from letter to mark.
        spans = "\0".join(self.piece.values())
        self.by_word = not re.search(f"[^\0{SPACE}]{SPACE}|\n", spans)
        self.before_mark = None if re.search(f"[{LETTER}][{MARK}]", spans) else re.compile(f"(?s:.*)[{LETTER}][{MARK}]").fullmatch
        said = [b""] * source.vocab_size()
        for i, p in self.piece.items():
            said[i] = p.replace(SPACE, " ").encode()
        for b, i in self.byte_ids.items():
            said[i] = bytes([b])
        self.lengths = np.array([len(x) for x in said])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(said), np.uint8)

    def encode_known(self, text: str) -> list[int]:
        """Ids of a text whose characters all are pieces: fill the prefix table, read it backwards."""
        last, apart, size = [0] * (len(text) + 1), self.apart, self.size
        for end, token in self.ends.iter(text):
            if not last[end] and apart[last[end - size[token]] << 32 | token]:
                last[end] = token
        ids, end = [], len(text) - 1
        while end >= 0:
            ids.append(last[end])
            end -= size[last[end]]
        return ids[::-1]

    def encode_chunk(self, text: str) -> bytes:
        """Ids of a chunk; a character without a piece becomes its UTF-8 bytes' tokens."""
        ids = []
        for k, part in enumerate(self.unknown.split(text)):
            ids += [self.byte_ids[b] for b in part.encode()] if k % 2 else self.encode_known(part)
        return array("i", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        if self.before_mark and self.before_mark(word):
            ids = self[word[:-1]] + self.encode_chunk(word[-1])
        else:
            ids = self.encode_chunk(word if word[:1] == "\n" else SPACE + word)
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as int32 bytes; none for null and empty texts."""
        if not text:
            return b""
        if not self.by_word:
            return self.encode_chunk(SPACE + text.replace(" ", SPACE))
        if "  " in text or SPACE in text or text[0] == " ":
            words = re.findall(f"[\n{SPACE}]{SPACE}*[^{SPACE}\n]*", SPACE + text.replace(" ", SPACE))
            words = [w.removeprefix(SPACE) for w in words]
        else:
            words = text.replace("\n", " \n").removeprefix(" ").split(" ")
            if text[0] == "\n":
                words.insert(0, "")
        return b"".join(map(self.__getitem__, words))

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of the texts of ids, and where each text ends; ``ends`` cuts the ids into texts.

        The space that encoding puts before a text is taken off again.
        """
        lengths, starts = self.lengths[ids], self.starts[ids]
        first = np.concatenate([[0], ends[:-1]])[np.diff(ends, prepend=0) > 0]
        first = first[(lengths[first] > 0) & (self.letters[starts[first]] == ord(" "))]
        lengths[first] -= 1
        starts[first] += 1
        upto = np.concatenate([[0], np.cumsum(lengths)])
        place = np.repeat(starts - upto[:-1], lengths)
        place += np.arange(len(place))
        return self.letters[place], upto[ends]


@lru_cache(maxsize=1)
def piece_table(model: bytes) -> PieceTable:
    """The table of a model, kept by the worker process from task to task."""
    return PieceTable(model)


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encoded_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """The documents' ``doc_id`` with ``ids`` (array of int) and ``decoded`` text.

    Whole texts are encoded, without begin or end ids. Null and empty texts give no ids
    and an empty text. Rows stay as they are, repeats included; other columns are left out.
    """
    kept = docs.select("doc_id", "text")
    schema = T.StructType([kept.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model)
        for batch in in_pieces(batches, "text", PIECE_BYTES):
            each = [table.encode(t.as_py()) for t in batch.column("text")]
            ids, ends = np.frombuffer(b"".join(each), np.int32), np.cumsum([len(x) // 4 for x in each])
            letters, text_ends = table.decode(ids, ends)
            offsets, text_offsets = (np.concatenate([[0], x]).astype(np.int32) for x in (ends, text_ends))
            decoded = pa.StringArray.from_buffers(len(each), pa.py_buffer(text_offsets), pa.py_buffer(letters))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(ids)), decoded], names=schema.names)

    return kept.mapInArrow(encode, schema)


def token_digests(encoded: DataFrame) -> DataFrame:
    """Number of tokens, and SHA-256 of the comma-joined ids and of the decoded text."""
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    return token_digests(encoded_documents(read_table(spark, data_dir, "documents"), read_model()))
