"""Find and mask secrets in texts with a trigram index.

Every rule's pattern gives a Boolean query over the trigrams its matches must hold.
Tasks index their texts block by block: for each trigram that a query names, the rows
that hold it. Intersecting those lists leaves few candidates for the patterns
themselves. A rule whose matches need no trigram is tried on every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as K
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlayer.llm.arrow_batches import in_pieces
from martlayer.sources.tables import read_table

BLOCK_BYTES = 4 << 20
MOST_STRINGS = 64
MASK = "[secret]"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches count when ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)
# A key runs to its END line. Where that is missing, it runs over its header fields and base64
# lines, whatever quotes or escapes part them; the last line may be short.
PRIVATE_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
               r"|(?:(?:\s|\\+[nrt])*(?:Proc-Type|DEK-Info):[\w\x20,-]*)*"
               r"(?:(?:\\+[nrt]|[^A-Za-z0-9/\\.-]){1,40}+[A-Za-z0-9+/]{32,}+={0,2})*+"
               r"(?:(?:\r?\n|(?:\\+r)?\\+n)[\x20\t\"'>]*[A-Za-z0-9+/]+={0,2}(?=[\"',;\x20\t]*(?:[\r\n\\]|\Z)))?)")
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Clauses that a text with a match meets: of each, all trigrams of one set, lower-cased.

    No clauses mean that no trigram is certain.
    """
    clauses: list[list[frozenset[str]]] = []

    def close(strings: set[str]) -> None:
        if min(map(len, strings)) >= 3:
            clauses.append([frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(strings)])

    def follow(tree, before: set[str]) -> set[str]:
        """Strings that end here when ``before`` is followed by the tree; {''} where they get unsure."""
        for op, value in tree:
            options: set[str] | None = None
            if op is K.LITERAL and value < 128:
                options = {chr(value).lower()}
            elif op is K.SUBPATTERN:
                options = exact(value[3])
            elif op is K.BRANCH:
                parts = [exact(branch) for branch in value[1]]
                options = None if None in parts else set().union(*parts)
            elif op is K.MAX_REPEAT and value[1] == 1:
                inside = exact(value[2])
                options = inside and inside | ({""} if value[0] == 0 else set())
            if options and len(options) * len(before) <= MOST_STRINGS:
                before = {a + b for a, b in product(before, options)}
            else:
                close(before)
                before = {""}
        return before

    def exact(tree) -> set[str] | None:
        """All strings a part can match, or None if it has more than a few."""
        held = len(clauses)
        marked = follow(tree, {"\0"})
        del clauses[held:]
        return {s[1:] for s in marked} if all(s[:1] == "\0" for s in marked) else None

    close(follow(_parser.parse(pattern), {""}))
    return clauses


class TrigramIndex:
    """Rows of a block of texts by the trigrams that the rules' queries name."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.queries = [trigram_query(r.pattern) for r in rules]
        self.named = sorted({g for query in self.queries for clause in query for s in clause for g in s})
        self.number = np.zeros(1 << 24, np.uint16)
        for n, gram in enumerate(self.named, 1):
            self.number[int.from_bytes(gram.encode(), "big")] = n
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[ord("A"):ord("Z") + 1] += 32

    def candidates(self, texts: list[str]) -> list[set[int] | range]:
        """For each rule, the rows that can match it."""
        coded = [t.encode() for t in texts]
        ends = np.cumsum([len(c) + 1 for c in coded])
        letters = self.lower[np.frombuffer(b"\0".join([*coded, b"\0\0"]), np.uint8)].astype(np.uint32)
        found = self.number[letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]]
        at = np.flatnonzero(found)
        rows, found = np.searchsorted(ends, at, "right"), found[at]
        postings = {gram: set(rows[found == n].tolist()) for n, gram in enumerate(self.named, 1)}
        return [set.intersection(*[set().union(*[set.intersection(*[postings[g] for g in grams]) for grams in clause])
                                   for clause in query]) if query else range(len(texts)) for query in self.queries]


def spans_of_block(texts: list[str], index: TrigramIndex, rules: tuple[Rule, ...]) -> list[list[tuple]]:
    """(start, rule number, end, start and end of the secret itself) for each text, in order."""
    spans: list[list[tuple]] = [[] for _ in texts]
    for n, (rule, rows) in enumerate(zip(rules, index.candidates(texts))):
        # Short runs of a plain repeated class are skipped by the pattern itself.
        pattern = rule.pattern[:-1] + f"{{{rule.least},}}" if re.fullmatch(r"\[[^]]+\]\+", rule.pattern) else rule.pattern
        search = re.compile(pattern, re.ASCII).finditer
        for row in rows:
            spans[row] += [(m.start(), n, m.end(), *m.span(rule.group)) for m in search(texts[row])
                           if m.end(rule.group) - m.start(rule.group) >= rule.least]
    return [sorted(s) for s in spans]


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans``: array of kind, start and end in code points, end exclusive.

    Spans come by start, then in the rules' order. Matches of one rule do not overlap,
    those of several may. Null and empty texts have none; repeated rows stay.
    """
    kept = docs.select("doc_id", "text")
    span = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(rules)
        for batch in in_pieces(batches, "text", BLOCK_BYTES):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = [[{"kind": rules[n].kind, "start": a, "end": b} for a, n, b, *_ in s]
                     for s in spans_of_block(texts, index, rules)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))], names=["doc_id", "spans"])

    doc_id = kept.schema["doc_id"].dataType.simpleString()
    return kept.mapInArrow(scan, f"doc_id {doc_id}, spans array<struct<kind:string,start:int,end:int>>")


def masked(text: str, spans: list[tuple]) -> str:
    """The text with every secret replaced by a mask, overlapping ones by one."""
    out, done = [], 0
    for start, end in sorted(s[3:] for s in spans):
        if start >= done:
            out += [text[done:start], MASK]
        done = max(done, end)
    return "".join(out) + text[done:]


def masked_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with the secrets in ``text`` masked. All rows and columns stay."""
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(rules)
        for batch in in_pieces(batches, "text", BLOCK_BYTES):
            texts = batch.column("text").to_pylist()
            found = spans_of_block([t or "" for t in texts], index, rules)
            clean = [masked(t, s) if s else t for t, s in zip(texts, found)]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(clean, pa.string()))

    return docs.mapInArrow(mask, docs.schema)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                 s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    found = secret_spans(read_table(spark, data_dir, "documents"))
    base = [r.kind for r in BASE_RULES]

    def kept(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *[F.size(kept(k)).cast("long").alias(f"n_{k}") for k in base],
                        F.sha2(listed(kept(*base)).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
