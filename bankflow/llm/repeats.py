"""Removal of long passages that stand earlier in the corpus, by suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from bankflow.llm.arrow_text import hash_between, hash_prefix, map_texts, mix64, slices, text_bytes
from bankflow.operators.membership import likely_among, marked, not_among
from bankflow.session import stored

#: Shortest repeat in bytes, and the length of the key by which equal strings meet.
SHORTEST, KEY = 100, 32
#: Most string starts in one run, which bounds the length of a piece.
LONGEST_RUN = 128
#: Bytes of text whose suffixes are sorted together; all suffixes with one key always are.
BUNCH_BYTES = 4 << 20
#: Most different places of one key whose text is held in one task; the strings of a more frequent key are dealt out one by one.
CROWD = 10_000


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def keyed_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring string starts that have the same key: key, first start, length, places of the key.

    The key of a string of ``SHORTEST`` bytes is the least-hashed ``KEY``-byte piece in it, the
    leftmost if several are equal.  Equal strings have equal keys, wherever they stand.
    """
    at = np.arange(len(data) - KEY + 1)
    pieces = mix64(hash_between(hash_prefix(data), at, at + KEY))
    # The upper bits order the pieces, the lower ones hold the place.
    bits = np.uint64(max(1, int(len(data)).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    chosen = sliding_minimum((pieces & ~low) | at.astype(np.uint64), SHORTEST - KEY + 1) & low
    keys = pieces[chosen.astype(np.int64)]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    length = np.diff(np.append(first, len(keys)))
    # Text that repeats itself has one key for long; such runs are cut.
    parts = -(-length // LONGEST_RUN)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first, length = np.repeat(first, parts) + part * LONGEST_RUN, np.repeat(length, parts) - part * LONGEST_RUN
    length = np.minimum(length, LONGEST_RUN)
    place = np.cumsum(np.append(True, chosen[1:] != chosen[:-1]))
    return keys[first], first, length, place[first + length - 1] - place[first] + 1


def runs_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id and the keyed runs of every text of at least ``SHORTEST`` bytes."""
    for batch in slices(batches):
        data, starts = text_bytes(batch.column("text"))
        found = [(i, *keyed_runs(data[a:b])) for i, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())) if b - a >= SHORTEST]
        if found:
            rows, keys, firsts, lengths, places = zip(*found)
            owner = pa.array(np.repeat(rows, [len(k) for k in keys]))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(owner), pa.array(np.concatenate(keys).view(np.int64)),
                pa.array(np.concatenate(firsts).astype(np.int32)), pa.array(np.concatenate(lengths).astype(np.int32)),
                pa.array(np.concatenate(places).astype(np.int32)),
            ], ["doc_id", "key", "start", "run", "places"])


def cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text under every run: key, doc_id, start, run, piece."""
    for batch in slices(batches):
        data, starts = text_bytes(batch.column("text"))
        runs = batch.column("runs")
        owner = np.repeat(np.arange(len(runs)), pc.list_value_length(runs).to_numpy())
        key, start, run = runs.flatten().flatten()
        begin = starts[owner] + start.to_numpy()
        size = run.to_numpy().astype(np.int64) + SHORTEST - 1
        ends = np.cumsum(size)
        text = data[np.arange(size.sum()) + np.repeat(begin - (ends - size), size)]
        pieces = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(text)])
        yield pa.RecordBatch.from_arrays([key, batch.column("doc_id").take(pa.array(owner)), start, run, pieces], ["key", "doc_id", "start", "run", "piece"])


def bunches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by key, in bunches that never part a key."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in slices(batches, "piece"):
        keys = batch.column("key").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if size >= BUNCH_BYTES and (cut or held[-1].column("key")[-1].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.concat_batches(held)


def diverse_suffixes(data: np.ndarray, offsets: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts in ``data`` of repeated strings that can't be extended to the left, and the piece of each.

    Strings are grouped by their first ``SHORTEST`` bytes.  If the byte before is the same for
    the whole group, the string one to the left repeats too and covers this one.  At
    the start of a run nothing is known of the byte before, so it counts as different.
    """
    piece = np.repeat(np.arange(len(run)), run)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(run) - run, run)
    at = offsets[piece] + within
    hashes = hash_between(hash_prefix(data), at, at + SHORTEST)
    order = np.argsort(hashes, kind="stable")
    new = np.append(True, np.diff(hashes[order]) != 0)
    group = np.flatnonzero(new)
    before = np.where(within > 0, data[at - 1].astype(np.int16), -1)[order]
    least, most = np.minimum.reduceat(before, group), np.maximum.reduceat(before, group)
    size = np.diff(np.append(group, len(order)))
    kept = order[np.repeat((size > 1) & ((least != most) | (least < 0)), size)]
    return at[kept], piece[kept]


def earlier_matches(rank: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted suffixes, the longest prefix that each shares with an earlier one, and which one that is.

    ``rank`` says how early a suffix stands in the corpus; ``common[i]`` is the length of
    the prefix that suffixes i and i + 1 share.  A stack walks the tree of common-prefix
    intervals.  Each interval is one repeat with all its occurrences: the earliest
    occurrence of every part stands for it, and all of these but the very earliest now
    have their longest earlier match.  Length 0 means that there is none.
    """
    length, match = np.zeros(len(rank), np.int64), np.full(len(rank), -1, np.int64)
    early = rank.tolist()
    stack: list[tuple[int, int]] = []  # (length of the prefix shared with what follows, earliest suffix of the part)
    for i, shared in enumerate([*common.tolist(), 0]):
        best = i
        while stack and stack[-1][0] > shared:
            depth, other = stack.pop()
            late, best = (best, other) if early[other] < early[best] else (other, best)
            length[late], match[late] = depth, best
        if stack and stack[-1][0] == shared and shared:
            other = stack.pop()[1]
            late, best = (best, other) if early[other] < early[best] else (other, best)
            length[late], match[late] = shared, best
        if shared:
            stack.append((shared, best))
    return length, match


def longest_matches(data: np.ndarray, at: np.ndarray, sizes: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the suffixes of ``sizes`` bytes at ``at``, the longest earlier match and its suffix, as :func:`earlier_matches` has them.

    Equal suffixes match the earliest of them in full; only that one goes into the suffix array.
    """
    whole = hash_between(hash_prefix(data), at, at + sizes) + sizes.astype(np.uint64)
    order = np.lexsort((rank, whole))
    new = np.append(True, np.diff(whole[order]) != 0)
    length, match = np.zeros(len(at), np.int64), np.full(len(at), -1, np.int64)
    match[order] = order[new][np.cumsum(new) - 1]
    length[order[~new]] = sizes[order[~new]]
    one = order[new]
    # The suffixes as rows of equal width; what lies behind a piece's end is blanked out.
    width = int(sizes.max())
    rows = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[at[one]]
    rows[np.arange(width) >= sizes[one, None]] = 0
    sorted_ = np.argsort(rows.view(f"S{width}").ravel(), kind="stable")
    rows, one = rows[sorted_], one[sorted_]
    differs = rows[1:] != rows[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    common = np.minimum(common, np.minimum(sizes[one[1:]], sizes[one[:-1]]))
    common[common < SHORTEST] = 0
    length[one], found = earlier_matches(rank[one], common)
    match[one] = one[found]
    return length, match


def repeats_of_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every repeated passage in a table of pieces: doc_id, start, length, and where it stands earlier."""
    for bunch in bunches(batches):
        data, offsets = text_bytes(bunch.column("piece"))
        start = bunch.column("start").to_numpy().astype(np.int64)
        at, piece = diverse_suffixes(data, offsets, bunch.column("run").to_numpy().astype(np.int64))
        if not len(at):
            continue
        sizes = offsets[piece + 1] - at
        doc_id = bunch.column("doc_id").to_numpy()[piece]
        place = start[piece] + at - offsets[piece]
        rank = np.empty(len(at), np.int64)
        rank[np.lexsort((place, doc_id))] = np.arange(len(at))
        length, match = longest_matches(data, at, sizes, rank)
        late = np.flatnonzero(length)
        late = late[np.lexsort((place[late], piece[late]))]
        # A passage that ends inside an earlier one of its piece adds nothing; repetitive text has one at every byte.
        ends = (piece[late] << 32) + place[late] + length[late]
        late = late[np.append(True, ends[1:] > np.maximum.accumulate(ends)[:-1])[: len(late)]]
        yield pa.RecordBatch.from_arrays([
            pa.array(doc_id[late]), pa.array(place[late]), pa.array(length[late]), pa.array(doc_id[match[late]]), pa.array(place[match[late]]),
        ], ["doc_id", "start", "length", "first_doc", "first_start"])


def piece_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of the text under every run: key, doc_id, start, run, hash."""
    for batch in cut_pieces(batches):
        data, offsets = text_bytes(batch.column("piece"))
        hashes = hash_between(hash_prefix(data), offsets[:-1], offsets[1:])
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(hashes.view(np.int64))], ["key", "doc_id", "start", "run", "hash"])


def string_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of every string of ``SHORTEST`` bytes in every run: key, doc_id, start, part, hash.

    Strings of one part start less than ``SHORTEST`` bytes apart.
    """
    for whole in cut_pieces(batches):
        for batch in slices([whole], "piece"):
            data, offsets = text_bytes(batch.column("piece"))
            run = batch.column("run").to_numpy().astype(np.int64)
            piece = np.repeat(np.arange(len(run)), run)
            within = np.arange(len(piece)) - np.repeat(np.cumsum(run) - run, run)
            at, start = offsets[piece] + within, batch.column("start").to_numpy().astype(np.int64)[piece]
            hashes = hash_between(hash_prefix(data), at, at + SHORTEST)
            owner = pa.array(piece)
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(owner), batch.column("doc_id").take(owner), pa.array(start + within),
                pa.array(start + within // SHORTEST * SHORTEST), pa.array(hashes.view(np.int64)),
            ], ["key", "doc_id", "start", "part", "hash"])


def with_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The texts that have any of the ``runs``, each with a list of them."""
    return likely_among(docs, runs, "doc_id").join(runs.groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "run")).alias("runs")), "doc_id")


def suffix_repeats(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The repeated passages under ``runs``, as :func:`find_repeats` returns them; all text of a key meets in one task."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = map_texts(with_runs(docs, runs), cut_pieces, f"key long, doc_id {kind}, start int, run int, piece binary")
    dealt = pieces.repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(repeats_of_pieces, f"doc_id {kind}, start long, length long, first_doc {kind}, first_start long")


def crowded_repeats(spark: SparkSession, docs: DataFrame, runs: DataFrame, crowd: int) -> DataFrame:
    """The repeated passages under keys of any frequency, as :func:`find_repeats` returns them.

    Equal pieces are repeats of the earliest of them, and only that one is searched further.
    Keys that still have more than ``crowd`` places are then searched string by string.  Both
    steps are partial aggregates, so no task holds all text of such a key.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    first = F.min(F.struct("doc_id", "start")).alias("first")
    later = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start"))
    pieces = stored(spark, map_texts(with_runs(docs, runs), piece_hashes, f"key long, doc_id {kind}, start int, run int, hash long"), "repeats-pieces")
    same = ["key", "run", "hash"]
    firsts = stored(spark, pieces.groupBy(*same).agg(first), "repeats-firsts")
    copies = pieces.join(firsts, same).filter(later).select(
        "doc_id", F.col("start").cast("long").alias("start"), (F.col("run") + SHORTEST - 1).cast("long").alias("length"),
        F.col("first.doc_id").alias("first_doc"), F.col("first.start").cast("long").alias("first_start"))
    # One place of a key has at most this many strings.
    places = F.ceil(F.col("run") / (SHORTEST - KEY + 1))
    different = firsts.join(firsts.groupBy("key").agg(F.sum(places).alias("places")), "key").select("first.doc_id", "key", "first.start", "run", "places")
    found = copies.union(suffix_repeats(docs, different.filter(F.col("places") <= crowd)))
    crowded = different.filter(F.col("places") > crowd)
    if crowded.isEmpty():
        return found
    strings = stored(spark, map_texts(with_runs(docs, crowded), string_hashes, f"key long, doc_id {kind}, start long, part long, hash long"), "repeats-strings")
    again = strings.join(strings.groupBy("key", "hash").agg(first, F.count(F.lit(1)).alias("n")).filter("n > 1"), ["key", "hash"]).filter(later)
    # Neighbouring strings that repeat neighbouring strings are one passage.
    shift = (F.col("first.start") - F.col("start")).alias("shift")
    joined = again.groupBy("doc_id", "part", F.col("first.doc_id").alias("first_doc"), shift).agg(F.min("start").alias("start"), F.max("start").alias("end"))
    return found.union(joined.select("doc_id", "start", (F.col("end") - F.col("start") + SHORTEST).alias("length"), "first_doc", (F.col("start") + F.col("shift")).alias("first_start")))


def find_repeats(spark: SparkSession, docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Passages of at least 100 bytes that also start earlier: smaller doc_id, or same text further left.

    ``docs`` has a unique integer doc_id and text.  A string's key is a short piece of it
    chosen by hash.  Only text under keys that occur more than once can repeat; it is
    dealt out by key, so that equal strings meet, and sorted as suffixes there.  Keys in
    more than ``crowd`` places go through :func:`crowded_repeats` instead.

    Returns doc_id, start, length, first_doc, first_start in bytes.  Passages may
    overlap; together they cover every byte of every such string.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = map_texts(docs, runs_of_texts, f"doc_id {kind}, key long, start int, run int, places int")
    repeated = runs.withColumn("times", F.sum("places").over(Window.partitionBy("key"))).filter("times > 1")
    repeated = stored(spark, repeated.select("doc_id", "key", "start", "run", "times"), "repeats-runs")
    found = suffix_repeats(docs, repeated.filter(F.col("times") <= crowd))
    crowded = repeated.filter(F.col("times") > crowd)
    return found if crowded.isEmpty() else found.union(crowded_repeats(spark, docs, crowded, crowd))


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows without their text: removed bytes, removed runs and the bytes that stay with the ``spans`` cut out."""
    for batch in slices(batches):
        data, starts = text_bytes(batch.column("text"))
        spans = batch.column("spans")
        owner = np.repeat(np.arange(len(spans)), pc.list_value_length(spans).to_numpy())
        begin, length = (c.to_numpy() for c in spans.flatten().flatten())
        # +1 where a span begins, -1 behind its end; the running sum is positive in covered bytes.
        change = np.zeros(len(data) + 1, np.int32)
        np.add.at(change, starts[owner] + begin, 1)
        np.add.at(change, starts[owner] + begin + length, -1)
        gone = np.cumsum(change[:-1]) > 0
        sums = np.append(0, np.cumsum(gone))
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        inner = starts[:-1][starts[:-1] < len(data)]
        opens[inner] = gone[inner]
        runs = np.append(0, np.cumsum(opens))
        removed = sums[starts[1:]] - sums[starts[:-1]]
        ends = (starts - sums[starts]).astype(np.int64)
        kept = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(data[~gone])])
        others = [c for c in batch.schema.names if c not in ("text", "spans")]
        yield pa.RecordBatch.from_arrays(
            [*map(batch.column, others), pa.array(removed), pa.array(runs[starts[1:]] - runs[starts[:-1]]), kept.cast(pa.binary())],
            [*others, "n_removed", "n_spans", "kept"])


def remove_repeats(spark: SparkSession, docs: DataFrame, crowd: int = CROWD, *, carried: str | None = None) -> DataFrame:
    """Texts without the passages that stand earlier in the corpus: doc_id, n_removed, n_spans, kept.

    Every byte covered by a 100-byte string that also starts earlier goes.  ``kept`` holds
    the remaining bytes; a cut may part a character.  Whole copies of an earlier text are
    known by their digest and aren't searched.  Texts that lose nothing are not sent between
    tasks.  Null text counts as empty.  ``carried``
    names a column that comes back with the rows, which saves joining them again.
    """
    given, docs = docs, docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digests = stored(spark, docs.select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("digest"), F.octet_length("text").cast("long").alias("size")), "repeats-digests")
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    copies = digests.join(firsts.select("doc_id"), "doc_id", "left_anti").filter(F.col("size") >= SHORTEST)
    copies = stored(spark, copies.select("doc_id", F.lit(0).cast("long").alias("start"), F.col("size").alias("length")), "repeats-copies")
    found = stored(spark, find_repeats(spark, not_among(docs, copies, "doc_id"), crowd).select("doc_id", "start", "length"), "repeats")
    removed = found.union(copies)
    spans = removed.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,length:bigint>>")
    whole = given.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *([carried] if carried else []))
    rest = whole.drop("text").schema.fields
    columns = [*rest, StructField("n_removed", LongType()), StructField("n_spans", LongType()), StructField("kept", BinaryType())]
    rows = marked(whole, removed, "doc_id")
    looked_up = rows.filter("likely").join(spans, "doc_id", "left").withColumn("spans", F.coalesce("spans", none))
    texts = looked_up.unionByName(rows.filter("NOT likely").withColumn("spans", none)).drop("likely")
    return map_texts(texts, cut_out, StructType(columns))
