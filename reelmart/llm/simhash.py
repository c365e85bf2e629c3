"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has eight bytes. Two fingerprints that differ in at most two bits
agree in at least six positional bytes (a byte together with its position), so an
inverted index over positional bytes finds them by counting. A posting list for one
byte would hold 1/256 of all fingerprints however large the corpus is; the index
therefore keys its lists on four positional bytes at once. ``POSITIONS`` is chosen so
that any two positions lie outside at least one of its sets: a pair with six
agreeing bytes always shares a list, whichever two bytes differ.

Within a list, shared positional bytes are tallied for each pair, pairs that reach
the guaranteed minimum stay, and the bit distance verifies them. Equal fingerprints
are collapsed before. A list longer than ``LIST_MAX`` (thousands of edited copies of
one text) is not paired up: its fingerprints are linked through shared one-bit
variants, which finds exactly the pairs within two bits at a cost linear in the list.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.common import free_name, map_texts, read_table
from reelmart.operators.components import connected_components
from reelmart.session import ensure_checkpoint_dir, work_root

SHINGLE_WORDS = 3
MAX_BITS = 2
MIN_BYTES = 8 - MAX_BITS
#: Byte positions of each posting key: every two of the eight positions are both
#: missing from at least one set.
POSITIONS = ((0, 1, 2, 3), (0, 1, 4, 5), (0, 1, 6, 7), (2, 3, 4, 5), (2, 3, 6, 7), (4, 5, 6, 7))
LIST_MAX = 64


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text, unsigned: a bit is set if it is set in over half of the
    XXH64 hashes (seed 42) of the lower-cased text's word shingles. No words: zero."""
    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(b" ".join(words), 42)
    rows = zip(*(words[i:] for i in range(shingle_words)))
    hashes = np.array([digest(b" ".join(row), 42) for row in rows], "<u8")
    set_in = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        part = hashes[start:start + (1 << 15)]
        set_in += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS, keep: Sequence[str] = ()) -> DataFrame:
    """``id`` and ``fp``, the fingerprint as a signed long, of every document, and its columns ``keep``."""
    def work(ids: list, texts: list) -> Iterator[dict]:
        values = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        yield {"id": pa.array(ids, pa.int64()), "fp": pa.array(values.view(np.int64))}

    return map_texts(docs, id_col, text_col, "id bigint, fp bigint", work, keep=keep)


def _byte(fp: Column, position: int) -> Column:
    return F.shiftrightunsigned(fp, 8 * position).bitwiseAND(F.lit(255))


def _posting_key(fp: Column, positions: tuple[int, ...]) -> Column:
    mask = sum(255 << (8 * p) for p in positions)
    return fp.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("bigint"))


def near_links(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints ``fp`` within ``MAX_BITS`` bits."""
    fp = F.col("fp")
    postings = distinct.select("fp", F.posexplode(F.array(
        *(_posting_key(fp, p) for p in POSITIONS))).alias("slot", "key"))
    lists = postings.groupBy("slot", "key").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    posted = postings.join(lists, ["slot", "key"])
    short = posted.where(F.col("length") <= LIST_MAX).select("slot", "key", "fp")
    a, b = F.col("a"), F.col("b")
    shared = sum((_byte(a, p) == _byte(b, p)).cast("int") for p in range(8))
    pairs = (short.withColumnRenamed("fp", "a").join(short.withColumnRenamed("fp", "b"), ["slot", "key"])
             .where(a < b).where(shared >= MIN_BYTES)
             .where(F.bit_count(a.bitwiseXOR(b)) <= MAX_BITS).select("a", "b"))
    # Two fingerprints within two bits share a variant that has one bit of either flipped.
    flips = F.array(F.lit(0).cast("bigint"), *(F.lit((1 << i) - (1 << 64) if i == 63 else 1 << i).cast("bigint")
                                               for i in range(64)))
    variants = (posted.where(F.col("length") > LIST_MAX).select("fp").distinct()
                .select("fp", F.explode(flips).alias("flip"))
                .select("fp", fp.bitwiseXOR(F.col("flip")).alias("variant")))
    hubs = variants.groupBy("variant").agg(F.min("fp").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return pairs.unionByName(variants.join(hubs, "variant").select("a", F.col("fp").alias("b")).where("a <> b"))


def _with_components(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, keep: Sequence[str] = ()) -> DataFrame:
    """``id``, ``fp``, ``root`` (names its component) and ``component_id`` of every row, and its columns ``keep``."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark, work_root(spark))
    marked = fingerprints(docs, id_col, text_col, shingle_words, keep).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("id").alias("least")).checkpoint()
    roots = connected_components(near_links(distinct))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "least", F.coalesce("root", "fp").alias("root")))
    components = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(rooted.select("fp", "root").join(components, "root"), "fp")


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id
    that links within ``MAX_BITS`` bits reach, for every document.

    Null texts count as empty; texts without words have fingerprint zero and link like
    any other. Repeated rows give repeated results. Rows without id take part, but a
    component made of them alone has no id. An empty table gives no rows.
    """
    return _with_components(docs, id_col, text_col, shingle_words).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each component, all columns as they were.

    The row with the smallest id stays; of texts that share it, the one with the smallest
    SHA-256. A row without id stays only if no row of its component has one. Rows are told
    apart by id and text, so a row never goes because of another one with its id.
    """
    digest = free_name(docs, "text_digest")
    tagged = docs.withColumn(digest, F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    found = _with_components(tagged, id_col, text_col, SHINGLE_WORDS, [digest])
    keepers = found.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", F.col(digest).alias("sha"))).alias("k"))
    keepers = keepers.select(F.col("k.id").alias("keeper"), F.col("k.sha").alias("sha"))
    kept = tagged.join(keepers, F.col(id_col).cast("bigint").eqNullSafe(F.col("keeper"))
                       & (F.col(digest) == F.col("sha")), "left_semi")
    # Only rows that repeat an id together with its text are still more than one here.
    return kept.dropDuplicates([id_col, digest]).drop(digest)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near copies."""
    return find_near_duplicates(read_table(spark, tables_dir, "documents"))
