"""Finding sequences of a fixed length that occur more than once in a corpus.

Texts are read as sequences of units (words or bytes) and every window of ``window``
units is a candidate. Four steps find the repeated ones without moving every window:

1. Whole copies: of equal texts, one stays to represent their windows.
2. Anchors: each window is represented by the run of ``gram`` units in it with the
   lowest hash. Equal windows have equal anchors, and neighbouring windows mostly share
   one, so there are about ``2 / (window - gram + 2)`` anchors per unit. Anchor hashes
   are dealt into slices, one for each shuffle partition, and counted there.
3. Windows: only documents with a repeated anchor are looked at again, and only windows
   on a repeated anchor are grouped, by a 96-bit fingerprint of the whole window.
4. The starts of repeated windows go back to their documents.

What repeats within a batch of documents is settled there: one entry speaks for it, so
a passage that a third of all documents share reaches a slice once per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.common import text_bytes, text_slices

_BASE, _OTHER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_RUN = pa.schema([("id", pa.int64()), ("key", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])
_RUN_DDL = "id bigint, key bigint, start int, stop int"


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * _OTHER
    return values ^ (values >> np.uint64(29))


def window_hash(units: np.ndarray, width: int, base: np.uint64) -> np.ndarray:
    """Polynomial hash of every ``width`` neighbouring units, built by doubling."""
    power, done, out, part, w = int(base), 0, None, units, 1
    while True:
        if width & w:
            if out is None:
                out = part
            else:
                n = len(units) - done - w + 1
                out = out[:n] * np.uint64(power) + part[done:done + n]
            done += w
        if 2 * w > width:
            return out
        part = part[:-w] * np.uint64(power) + part[w:]
        power, w = power * power % 2 ** 64, 2 * w


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    w = 1
    while 2 * w <= width:
        values, w = pick(values[:-w], values[w:]), 2 * w
    return pick(values[:len(values) - width + w], values[width - w:]) if width > w else values


def fingerprints(units: np.ndarray, window: int, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64 and 32 independent bits of the windows that begin at ``start``."""
    high = window_hash(units, window, _BASE)[start]
    low = mixed(window_hash(mixed(units ^ _OTHER), window, _OTHER)[start])
    return high, (low >> np.uint64(32)).astype(np.uint32)


def spread(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``length`` numbers from each ``first`` on, one after the other."""
    return np.arange(length.sum()) + np.repeat(first - np.cumsum(length) + length, length)


@dataclass(frozen=True)
class Windows:
    """What to look for: windows of ``window`` units that occur anywhere else, or, with
    ``earlier_only``, that also occur in a document with a smaller id."""

    #: 64-bit values of a text's units. With ``by_byte`` every byte is a unit.
    units: Callable[[bytes], np.ndarray]
    by_byte: bool
    window: int
    gram: int
    earlier_only: bool
    batch_bytes: int


class Batch:
    """Units of several documents in one array, and the anchor hash of every window."""

    def __init__(self, rule: Windows, texts: list[bytes]) -> None:
        self.raw = np.frombuffer(b"".join(texts), np.uint8) if rule.by_byte else None
        parts = [rule.units(t) for t in texts]
        sizes = np.array([len(p) for p in parts], np.int64)
        self.first = np.cumsum(sizes) - sizes
        self.units = np.concatenate(parts)
        self.doc = np.repeat(np.arange(len(parts), dtype=np.int32), sizes)
        self.enough = len(self.units) >= rule.window
        if self.enough:
            reach = rule.window - rule.gram + 1
            self.grams = np.maximum(mixed(window_hash(self.units, rule.gram, _BASE)), np.uint64(1))
            inside = self.doc[:len(self.doc) - rule.window + 1] == self.doc[rule.window - 1:]
            # Windows that reach into the next document have no anchor.
            self.anchor = np.where(inside, sliding(self.grams, reach, np.minimum), np.uint64(0))

    def anchors(self, rule: Windows) -> np.ndarray:
        """Positions that are the anchor of some window, ties included."""
        edge = np.zeros(rule.window - rule.gram, np.uint64)
        chosen = sliding(np.concatenate([edge, self.anchor, edge]), len(edge) + 1, np.maximum)
        return np.flatnonzero(chosen == self.grams)


def runs(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of stretches of consecutive starts within one document."""
    cut = np.flatnonzero((np.diff(start) != 1) | (np.diff(doc) != 0))
    return np.append(0, cut + 1), np.append(cut, len(start) - 1)


def _dealt(slices: int, own: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Entries of each slice, in their order."""
    own = own.astype(np.int32)
    order = np.argsort(own, kind="stable")
    ends = np.cumsum(np.bincount(own, minlength=slices))
    for s in np.unique(own).tolist():
        yield s, order[(ends[s - 1] if s else 0):ends[s]]


def anchor_codes(hashes: np.ndarray, slices: int) -> tuple[np.ndarray, np.ndarray]:
    """The slice of each hash, and a code that tells it from others of its slice."""
    own = (hashes & np.uint64(0xFFFFFFFF)) % np.uint64(slices)
    return own, (hashes >> np.uint64(32) << np.uint64(32)) | own


def anchor_hashes(rule: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]:
    """A reader of the anchor hashes in batches of ``id``, ``key`` and ``text``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for part in text_slices(batches, 2, rule.batch_bytes):
            batch = Batch(rule, part.column(2).to_pylist())
            if batch.enough:
                yield batch.grams[batch.anchors(rule)]
    return read


def count_anchors(texts: DataFrame, rule: Windows, slices: int,
                  repeated: Callable[[np.ndarray, np.ndarray], np.ndarray],
                  candidate: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """``id``, ``key`` and ``anchor`` (its code) of the repeated anchors of every document.

    ``repeated(hashes, weights)`` tells which entries of a slice occur more than once; it
    may say so too often, never too seldom. Within a slice 32 bits of a hash are enough.
    Anchors that ``candidate`` rules out are not sent there."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 2, rule.batch_bytes):
            ids, keys = (part.column(i).to_numpy() for i in (0, 1))
            batch = Batch(rule, part.column(2).to_pylist())
            if not batch.enough:
                continue
            at = batch.anchors(rule)
            if candidate:
                at = at[candidate(batch.grams[at])]
            if not len(at):
                continue
            own, codes = anchor_codes(batch.grams[at], slices)
            doc = batch.doc[at]
            order = np.lexsort((doc, codes))
            codes, doc, own = codes[order], doc[order], own[order]
            if rule.earlier_only:  # repeats within a document do not matter
                new = np.append(True, (codes[1:] != codes[:-1]) | (doc[1:] != doc[:-1]))[:len(codes)]
                codes, doc, own = codes[new], doc[new], own[new]
            first = np.append(True, codes[1:] != codes[:-1])[:len(codes)]
            group = np.cumsum(first) - 1
            many = (np.bincount(group) > 1)[group]
            out = {n: [] for n in ("slice", "codes", "spoken", "ids", "keys", "counts", "settled")}

            def add(s: int, settled: bool, entries: np.ndarray, spoken: np.ndarray) -> None:
                entries = entries[np.argsort(doc[entries], kind="stable")]
                start = np.flatnonzero(np.append(True, np.diff(doc[entries]) != 0)[:len(entries)])
                of = doc[entries][start]
                short = lambda x: (x >> np.uint64(32)).astype(np.uint32)
                for name, value in (("slice", s), ("settled", settled), ("spoken", short(codes[spoken])),
                                    ("codes", codes[entries] if settled else short(codes[entries])),
                                    ("ids", ids[of]), ("keys", keys[of]),
                                    ("counts", np.diff(np.append(start, len(entries))).astype(np.int32))):
                    out[name].append(value.tobytes() if isinstance(value, np.ndarray) else value)

            sent = np.flatnonzero(first)
            for s, entries in _dealt(slices, own[sent]):
                entries = sent[entries]
                add(s, False, entries[~many[entries]], entries[many[entries]])
            if many.any():  # to any slice: they need no counting
                add(int(own[0]), True, np.flatnonzero(many), sent[:0])
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("slice", pa.int32()), *((n, pa.binary()) for n in ("codes", "spoken", "ids", "keys", "counts")),
                ("settled", pa.bool_())]))

    def settle(part: pa.Table) -> pa.Table:
        found = []
        for settled in (True, False):
            rows = part.filter(pa.compute.equal(part["settled"], settled))
            codes, spoken, ids, keys, counts = (np.frombuffer(b"".join(rows[n].to_pylist()), t) for n, t in (
                ("codes", np.uint64 if settled else np.uint32), ("spoken", np.uint32), ("ids", np.int64),
                ("keys", np.int64), ("counts", np.int32)))
            keep = slice(None)
            if not settled:
                weights = np.repeat(np.array([1, 2]), [len(codes), len(spoken)])
                keep = repeated(np.concatenate([codes, spoken]).astype(np.uint64), weights)[:len(codes)]
                codes = (codes.astype(np.uint64) << np.uint64(32)) | np.uint64(part["slice"][0].as_py())
            found.append((np.repeat(ids, counts)[keep], np.repeat(keys, counts)[keep], codes[keep].view(np.int64)))
        return pa.table(dict(zip(("id", "key", "anchor"), map(np.concatenate, zip(*found)))))

    packed = texts.select("id", "key", "text").mapInArrow(
        gather, "slice int, codes binary, spoken binary, ids binary, keys binary, counts binary, settled boolean")
    return packed.groupBy("slice").applyInArrow(settle, "id bigint, key bigint, anchor bigint")


def group_windows(texts: DataFrame, rule: Windows, slices: int) -> DataFrame:
    """``id``, ``key``, ``start`` and ``stop`` of stretches of repeated window starts.
    ``texts`` carry their repeated ``anchors``."""
    def order_of(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((low, high))
        new = np.append(True, (low[order][1:] != low[order][:-1]) | (high[order][1:] != high[order][:-1]))[:len(order)]
        return order, np.flatnonzero(new)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 2, rule.batch_bytes):
            ids, keys = (part.column(i).to_numpy() for i in (0, 1))
            batch = Batch(rule, part.column(2).to_pylist())
            if not batch.enough:
                continue
            known = np.unique(part.column(3).flatten().to_numpy().view(np.uint64))
            own, codes = anchor_codes(batch.anchor, slices)
            start = np.flatnonzero(np.isin(codes, known) & (batch.anchor > 0))
            if not len(start):
                continue
            high, low = fingerprints(batch.units, rule.window, start)
            doc, own = batch.doc[start], own[start]
            order, new = order_of(low, high)
            count = np.diff(np.append(new, len(order)))
            settled, speaks = np.zeros(len(order), bool), np.zeros(len(order), bool)
            if rule.earlier_only:
                least = np.minimum.reduceat(ids[doc[order]], new)
                settled[order] = ids[doc[order]] > np.repeat(least, count)
            else:
                settled[order] = np.repeat(count > 1, count)
                speaks[order[new[count > 1]]] = True
            place = (start - batch.first[doc]).astype(np.int32)
            out = {n: [] for n in ("slice", "settled", "prints", "ids", "keys", "start", "length")}

            def add(s: int, done: bool, entries: np.ndarray) -> None:
                a, b = runs(doc[entries] * 2 + speaks[entries], place[entries])
                of = doc[entries][a]
                at = np.where(speaks[entries][a] & (not done), np.int32(-1), place[entries][a])
                if done:
                    prints = b""
                elif rule.by_byte:  # the text of a stretch is shorter than its fingerprints
                    prints = batch.raw[spread(start[entries][a], b - a + rule.window)].tobytes()
                else:
                    prints = high[entries].tobytes() + low[entries].tobytes()
                for name, value in (("slice", s), ("settled", done), ("prints", prints), ("ids", ids[of].tobytes()),
                                    ("keys", keys[of].tobytes()), ("start", at.astype(np.int32).tobytes()),
                                    ("length", (b - a + 1).astype(np.int32).tobytes())):
                    out[name].append(value)

            sent = np.flatnonzero(~settled | speaks)
            for s, entries in _dealt(slices, own[sent]):
                add(s, False, sent[entries])
            if settled.any():
                add(int(own[0]), True, np.flatnonzero(settled))
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("slice", pa.int32()), ("settled", pa.bool_()),
                *((n, pa.binary()) for n in ("prints", "ids", "keys", "start", "length"))]))

    def unpacked(prints: bytes, lengths: bytes) -> tuple[np.ndarray, np.ndarray]:
        length = np.frombuffer(lengths, np.int32).astype(np.int64)
        if not rule.by_byte:
            return np.frombuffer(prints, np.uint64, length.sum()), np.frombuffer(prints, np.uint32, offset=8 * length.sum())
        held = length + rule.window - 1
        return fingerprints(rule.units(prints), rule.window, spread(np.cumsum(held) - held, length))

    def settle(part: pa.Table) -> pa.Table:
        found = []
        for done in (True, False):
            rows = part.filter(pa.compute.equal(part["settled"], done))
            ids, keys, start, length = (np.frombuffer(b"".join(rows[n].to_pylist()), t) for n, t in (
                ("ids", np.int64), ("keys", np.int64), ("start", np.int32), ("length", np.int32)))
            if not done and len(start):
                prints = zip(*(unpacked(*row) for row in zip(rows["prints"].to_pylist(), rows["length"].to_pylist())))
                high, low = map(np.concatenate, prints)
                order, new = order_of(low, high)
                run = np.repeat(np.arange(len(start)), length)
                count = np.diff(np.append(new, len(order)))
                hit = np.zeros(len(order), bool)
                if rule.earlier_only:
                    least = np.minimum.reduceat(ids[run[order]], new)
                    hit[order] = ids[run[order]] > np.repeat(least, count)
                else:  # an entry without a start speaks for several, settled where they were seen
                    hit[order] = np.repeat(np.add.reduceat(np.where(start[run[order]] < 0, 2, 1), new) > 1, count)
                    hit &= start[run] >= 0
                run, place = run[hit], spread(start, length)[hit]
                if not len(run):
                    continue
                a, b = runs(run, place)
                ids, keys, start, length = ids[run[a]], keys[run[a]], place[a], b - a + 1
            found.append((ids, keys, start.astype(np.int32), (start + length).astype(np.int32)))
        return pa.Table.from_arrays([np.concatenate(x) for x in zip(*found)], schema=_RUN) if found else _RUN.empty_table()

    packed = texts.select("id", "key", "text", "anchors").mapInArrow(
        gather, "slice int, settled boolean, prints binary, ids binary, keys binary, start binary, length binary")
    return packed.groupBy("slice").applyInArrow(settle, _RUN_DDL)


def with_repeats(docs: DataFrame, rule: Windows, repeated: Callable[[np.ndarray, np.ndarray], np.ndarray],
                 id_col: str = "doc_id", text_col: str = "text",
                 prefilter: Callable[[DataFrame], Callable[[np.ndarray], np.ndarray]] | None = None) -> DataFrame:
    """``id``, ``text`` (bytes) and ``repeats`` of every document: stretches (``start``,
    ``stop``) of positions where a repeated window starts. The last one of a whole copy may
    go beyond the text. A null id sorts after all others and comes back as the largest long.

    ``prefilter`` reads all texts (``id``, ``key``, ``text``) once before the other steps and
    gives the test for anchors that may be repeated."""
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = text_bytes(text_col)
    # Keys that are never null keep the shuffled texts the same, and so reused, for all three joins.
    texts = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(2 ** 63 - 1)).alias("id"),
                        F.xxhash64(text).alias("key"), text.alias("text"))
    members = texts.select("id", "key", F.octet_length("text").alias("size"))
    groups = members.groupBy("key", "size").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"))
    stand_ins = groups.select(F.col("least").alias("id"), "key").distinct()
    anchors = count_anchors(texts.join(stand_ins, ["id", "key"]), rule, slices, repeated,
                            prefilter(texts) if prefilter else None)
    of_doc = anchors.groupBy("id", "key").agg(F.collect_set("anchor").alias("anchors"))
    windows = group_windows(texts.join(of_doc, ["id", "key"]), rule, slices)
    copied = F.col("id") > F.col("least") if rule.earlier_only else F.col("copies") > 1
    copies = (members.join(groups.where("copies > 1"), ["key", "size"]).where(copied)
              .select("id", "key", F.lit(0).alias("start"), F.lit(2 ** 31 - 1).alias("stop")).distinct())
    repeats = windows.unionByName(copies).groupBy("id", "key").agg(
        F.collect_list(F.struct("start", "stop")).alias("repeats"))
    return texts.join(repeats, ["id", "key"], "left").select("id", "text", "repeats")


def covered(repeats: list[dict] | None, units: int, window: int) -> np.ndarray:
    """Which of a text's units lie in a repeated window."""
    change = np.zeros(units + 1, np.int32)
    for run in repeats or ():
        stop = min(run["stop"], units - window + 1)
        if run["start"] < stop:
            change[run["start"]] += 1
            change[stop + window - 1] -= 1
    return np.cumsum(change[:-1]) > 0
