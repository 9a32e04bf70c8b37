"""Which tokens of two tokenizers stand for the same bytes, counted over a corpus.

Both tokenizers cut a text into tokens.  Where tokens of both end at the same byte, the text
is cut into groups; every token of one side is linked with every token of the other side in
its group.  The count of a pair of ids is the number of documents that hold it linked.

Links outnumber the letters of a corpus, so they are never rows of a table.  Each batch of
documents becomes a run: its pair-document records, split by the first tokenizer's id
into ``PARTS`` parts, each sorted by pair and compressed.  Heap merges of ``FAN`` runs
at a time add up the number of documents per pair, until each part is one run.  All pairs of
one id lie side by side there, which gives the id's highest count.  The counts then go back to
the runs, ``FAN`` at a time, and each document adds up those of its links.  A pair that
every document holds is one record per run, so frequent tokens burden no task.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
import uuid

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.llm.arrow_text import map_texts, slices
from bankflow.session import stored

PARTS, FAN = 32, 32
#: Texts of a run, in bytes; a longer text is a run of its own.
RUN_BYTES = 1 << 22
#: Text pieces whose tokens a task remembers.
MEMORY = 600_000

RUNS = ("run long, part int, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, "
        "pairs binary, holders binary, places binary, times binary")
COUNTS = "part int, run long, pairs binary, holders binary"
SHARES = "run long, n_best array<long>, count_sum array<long>"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, groups string"

# Neither tokenizer has a token across this place: a single space between two other characters.
_CUT = re.compile(r" (?<=\S )(?=\S)")


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 3)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, one after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Aligner:
    """Tokenizes pieces of text with both tokenizers and remembers the groups of each piece."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(byte_level_json)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        rest = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.b.get_piece_size())
        ]
        self.a_sizes, self.b_sizes = (np.array([len(b) for b in x]) for x in (self.a_bytes, self.b_bytes))
        self.forget()

    def forget(self) -> None:
        self.seen: dict[str, int] = {}
        self.texts: list[str] = []
        #: valid, tokens of both sides, groups, links and first link of each piece
        self.facts = np.zeros((0, 6), np.int64)
        self.links = np.zeros(0, np.int64)

    def learn(self, pieces: list[str]) -> None:
        """Align new pieces, each with a space before it."""
        a_ids = [e.ids for e in self.a.encode_batch([" " + p for p in pieces], add_special_tokens=False)]
        b_ids = self.b.encode(pieces, num_threads=1)
        raw = [(" " + p).encode() for p in pieces]
        valid = np.ones(len(pieces), bool)
        whole = b"".join(raw)
        if any(b"".join([written[i] for ids in x for i in ids]) != whole for x, written in ((a_ids, self.a_bytes), (b_ids, self.b_bytes))):
            valid[:] = [b"".join([self.a_bytes[i] for i in x]) == b"".join([self.b_bytes[i] for i in y]) == r for x, y, r in zip(a_ids, b_ids, raw)]
        n_a, n_b = (np.array([len(x) for x in ids]) * valid for ids in (a_ids, b_ids))
        a, b = (np.array([i for ids, ok in zip(x, valid.tolist()) if ok for i in ids], np.int64) for x in (a_ids, b_ids))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = a_ends[np.append(b_ends, -1)[np.searchsorted(b_ends, a_ends)] == a_ends]
        a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        a_in, b_in = np.bincount(a_group, minlength=len(ends)), np.bincount(b_group, minlength=len(ends))
        piece_ends = np.cumsum([len(r) * ok for r, ok in zip(raw, valid)])
        group_ends = np.searchsorted(ends, piece_ends, "right")
        n_groups = np.diff(group_ends, prepend=0)
        linked = np.append(0, np.cumsum(a_in * b_in))[group_ends]
        links = np.repeat(a, b_in[a_group]) << 32 | b[_spans((np.cumsum(b_in) - b_in)[a_group], b_in[a_group])]
        # "a1,a2|b1;" for each group: every id is followed by the sign behind it.
        in_order = np.empty(len(a) + len(b), np.int64)
        in_order[np.arange(len(a)) + (np.cumsum(b_in) - b_in)[a_group]] = a
        in_order[np.arange(len(b)) + np.cumsum(a_in)[b_group]] = b
        signs = np.full(len(in_order), ",")
        last = np.cumsum(np.stack([a_in, b_in], 1).ravel()) - 1
        signs[last[::2]], signs[last[1::2]] = "|", ";"
        ids = [f"{i}{s}" for i, s in zip(in_order.tolist(), signs.tolist())]
        token_ends = np.cumsum(n_a + n_b).tolist()
        self.texts += ["".join(ids[s:e]) for s, e in zip([0, *token_ends], token_ends)]
        first = len(self.links) + np.append(0, linked[:-1])
        self.facts = np.concatenate([self.facts, np.stack([valid, n_a, n_b, n_groups, np.diff(linked, prepend=0), first], 1)])
        self.links = np.concatenate([self.links, links])
        self.seen.update(zip(pieces, range(len(self.seen), len(self.seen) + len(pieces))))

    def run(self, batch: pa.RecordBatch, whole_groups: bool):
        """The rows of one run: its documents, then the parts of its pair-document records."""
        cut = [_CUT.split(t) if t else [] for t in batch["text"].to_pylist()]
        new = {p for pieces in cut for p in pieces if p not in self.seen}
        if len(self.seen) + len(new) > MEMORY:
            self.forget()
            new = {p for pieces in cut for p in pieces}
        if new:
            self.learn(list(new))
        sizes = np.array([len(p) for p in cut])
        doc = np.repeat(np.arange(len(cut)), sizes)
        piece = np.fromiter((self.seen[p] for pieces in cut for p in pieces), np.int64, len(doc))
        valid = np.bincount(doc[self.facts[piece, 0] == 0], minlength=len(cut)) == 0
        doc, piece = doc[valid[doc]], piece[valid[doc]]
        run = uuid.uuid4().int >> 65
        sums = np.zeros((len(cut), 4), np.int64)
        np.add.at(sums, doc, self.facts[piece, 1:5])
        texts = ["".join([self.texts[self.seen[p]] for p in pieces])[:-1] if ok else "" for pieces, ok in zip(cut, valid.tolist())]
        yield [
            {"run": run, "part": -1, "place": i, "doc_id": doc_id, "n_a": n[0], "n_b": n[1], "n_groups": n[2], "n_links": n[3],
             "groups_sha256": hashlib.sha256(text.encode()).hexdigest() if text else "", "groups": text if whole_groups else None}
            for i, (doc_id, n, text) in enumerate(zip(batch["doc_id"].to_pylist(), sums.tolist(), texts))
        ]
        # Each distinct piece of a document once, then each distinct pair of the document once.
        key, times = np.unique(doc * len(self.seen) + piece, return_counts=True)
        doc, piece = np.divmod(key, max(1, len(self.seen)))
        count = self.facts[piece, 4]
        pairs, pair = np.unique(self.links[_spans(self.facts[piece, 5], count)], return_inverse=True)
        record, at = np.unique(pair * len(cut) + np.repeat(doc, count), return_inverse=True)
        total = np.zeros(len(record), np.int64)
        np.add.at(total, at, np.repeat(times, count))
        pair, place = np.divmod(record, len(cut))
        part = (pairs >> 32) % PARTS
        for p in np.unique(part).tolist():
            own = part[pair] == p
            yield [{"run": run, "part": p, "pairs": _pack(pairs[part == p]), "holders": _pack(np.bincount(pair[own], minlength=len(pairs))[part == p]),
                    "places": _pack(place[own].astype(np.uint32)), "times": _pack(total[own].astype(np.uint32))}]


_aligners: dict[str, Aligner] = {}


def _merge(runs: pa.Table) -> pa.Table:
    """One run out of several: a heap merge by pair that adds up the documents."""
    pairs = [_unpack(r, np.int64) for r in runs["pairs"].to_pylist()]
    holders = [_unpack(r, np.int64) for r in runs["holders"].to_pylist()]
    ranks = np.unique(np.concatenate(pairs))
    # A record is one number, its pair's rank before its source, so that the heap compares plain numbers.
    source = np.cumsum([0, *map(len, pairs)])
    records = [(np.searchsorted(ranks, p) << 32 | np.arange(s, s + len(p))).tolist() for p, s in zip(pairs, source)]
    merged = np.fromiter(heapq.merge(*records), np.int64, source[-1])
    starts = np.flatnonzero(np.diff(merged >> 32, prepend=-1))
    total = np.add.reduceat(np.concatenate(holders)[merged & 0xFFFFFFFF], starts)
    return pa.table({"part": runs["part"][:1], "run": runs["next"][:1], "pairs": pa.array([_pack(ranks)]), "holders": pa.array([_pack(total)])})


def _give_back(runs: pa.Table, counted: pa.Table) -> pa.Table:
    """What the pairs of one part add to the sums of each run's documents."""
    if not len(runs):
        return pa.table({"run": pa.array([], pa.int64()), "n_best": pa.array([], pa.list_(pa.int64())), "count_sum": pa.array([], pa.list_(pa.int64()))})
    pairs, count = _unpack(counted["pairs"][0].as_py(), np.int64), _unpack(counted["holders"][0].as_py(), np.int64)
    of_id = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
    best = count == np.repeat(np.maximum.reduceat(count, of_id), np.diff(np.append(of_id, len(pairs))))
    rows = []
    for run in runs.select(["run", "pairs", "holders", "places", "times"]).to_pylist():
        at = np.repeat(np.searchsorted(pairs, _unpack(run["pairs"], np.int64)), _unpack(run["holders"], np.int64))
        place, times = _unpack(run["places"], np.uint32), _unpack(run["times"], np.uint32).astype(np.int64)
        sums = np.zeros((2, int(place.max()) + 1), np.int64)
        np.add.at(sums[0], place, times * best[at])
        np.add.at(sums[1], place, times * count[at])
        rows.append((run["run"], sums[0], sums[1]))
    return pa.table({"run": pa.array([r[0] for r in rows], pa.int64()), "n_best": pa.array([r[1] for r in rows], pa.list_(pa.int64())),
                     "count_sum": pa.array([r[2] for r in rows], pa.list_(pa.int64()))})


def _add_up(docs: pa.Table, shares: pa.Table) -> pa.Table:
    """The documents of one run with the sums of all parts."""
    places = docs["place"].to_numpy()
    for name in ("n_best", "count_sum"):
        total = np.zeros(int(places.max(initial=0)) + 1, np.int64)
        for share in shares[name]:
            total[: len(share)] += share.values.to_numpy()
        docs = docs.append_column(name, pa.array(total[places]))
    return docs.select([c.split()[0] for c in ALIGNED.split(", ")])


class Alignment:
    """The tokens of two tokenizers over ``docs`` (doc_id, text), aligned and counted.

    ``byte_level_json`` is the content of a byte-level BPE file of the tokenizers library,
    ``piece_model`` that of a SentencePiece model.  The first encodes a space and the text,
    the second the text, before which it puts the space itself.  Texts that are null, empty,
    or not given back byte for byte by both have no tokens.
    """

    def __init__(self, spark: SparkSession, docs: DataFrame, byte_level_json: str, piece_model: bytes, whole_groups: bool = False):
        key = hashlib.sha256(byte_level_json.encode() + piece_model).hexdigest()

        def encode(batches):
            aligner = _aligners.get(key) or _aligners.setdefault(key, Aligner(byte_level_json, piece_model))
            schema = None
            for batch in slices(batches, most=RUN_BYTES):
                for rows in aligner.run(batch, whole_groups):
                    schema = schema or pa.schema([(n, _ARROW[k]) for n, k in (c.split() for c in RUNS.split(", "))])
                    yield pa.RecordBatch.from_pylist(rows, schema)
            aligner.forget()

        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        rows = stored(spark, map_texts(texts, encode, RUNS), "token-runs")
        self.docs, self.runs = rows.filter("part < 0"), rows.filter("part >= 0")
        self.n_runs = max(1, self.docs.agg(F.count_distinct("run")).first()[0])
        left, counted = self.n_runs, self.runs.select("part", self._number().alias("run"), "pairs", "holders")
        while True:
            left = -(-left // FAN)
            merged = counted.withColumn("next", F.expr(f"run div {FAN}"))
            counted = stored(spark, merged.groupBy("part", "next").applyInArrow(_merge, COUNTS), "pair-counts")
            if left == 1:
                break
        self.counted = counted

    def _number(self) -> Column:
        """A number below ``n_runs`` for each run; few runs share one."""
        return F.pmod(F.xxhash64("run"), F.lit(self.n_runs))

    def pair_counts(self) -> DataFrame:
        """a_id, b_id, n_docs: the number of documents that hold each pair linked."""
        def rows(batches):
            for batch in batches:
                for pairs, holders in zip(batch["pairs"].to_pylist(), batch["holders"].to_pylist()):
                    pairs = _unpack(pairs, np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(_unpack(holders, np.int64))], ["a_id", "b_id", "n_docs"])

        return self.counted.select("pairs", "holders").mapInArrow(rows, "a_id long, b_id long, n_docs long")

    def documents(self) -> DataFrame:
        """Per document: tokens of both sides, groups, links, links with the highest count of their first id, and the sum of counts.

        ``groups_sha256`` is the digest of the groups, written as ``a1,a2|b1;a3|b2,b3``, and
        ``groups`` that text itself if ``whole_groups`` was asked for.
        """
        sections = -(-self.n_runs // FAN)
        runs = self.runs.drop("groups").withColumn("section", F.floor(self._number() / FAN))
        counted = self.counted.select("part", "pairs", "holders").withColumn("section", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sections - 1).cast("long"))))
        shares = runs.groupBy("part", "section").cogroup(counted.groupBy("part", "section")).applyInArrow(_give_back, SHARES)
        return self.docs.groupBy("run").cogroup(shares.groupBy("run")).applyInArrow(_add_up, ALIGNED)


_ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
