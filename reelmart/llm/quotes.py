"""Conversations from messages that quote each other.

A reply carries what it answers as quoted lines, and what that answered as lines quoted
twice, and so on. The text of a message is parsed into passages: stretches of lines of
one quote level, ended by a blank line or a change of level. Passages are normalised
(markers, letter case and spacing do not count) and hashed. Every quoted passage is
joined to the last message before it that wrote the same passage in the same thread. The first
quote level names the message that is answered; deeper levels stand in where it is not
found. What is left is each message's own text and its place in a tree of replies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.ordering import with_earlier
from reelmart.session import ensure_checkpoint_dir, work_root

_MARKERS = re.compile(r"(?:[ \t]*>)+[ \t]?")
_PASSAGES = "array<struct<level: int, place: int, hash_high: bigint, hash_low: bigint>>"


def parse_quotes(text: str) -> list[tuple[int, str]]:
    """Passages of a message in order, each with its quote level (0: the author's own)."""
    out, lines, level = [], [], 0
    for line in [*text.split("\n"), ""]:
        marker = _MARKERS.match(line)
        depth = marker[0].count(">") if marker else 0
        body = line[marker.end():] if marker else line
        if lines and (depth != level or not body.strip()):
            out.append((level, "\n".join(lines)))
            lines = []
        if body.strip():
            lines.append(body)
            level = depth
    return out


def passage_hash(passage: str) -> tuple[int, int]:
    """128 bits of the normalised passage, as two signed longs."""
    digest = xxhash.xxh3_128_digest(" ".join(passage.lower().split()).encode("utf-8", "replace"))
    return int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big", signed=True)


def parse_messages(messages: DataFrame) -> DataFrame:
    """``thread``, ``id``, ``role``, ``own_text`` (without quotes) and the hashed ``passages`` of every message."""
    kind = pa.list_(pa.struct([("level", pa.int32()), ("place", pa.int32()), ("hash_high", pa.int64()), ("hash_low", pa.int64())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [parse_quotes(t or "") for t in batch.column(3).to_pylist()]
            own = ["\n\n".join(p for level, p in ps if not level) for ps in parsed]
            passages = [[dict(zip(("level", "place", "hash_high", "hash_low"), (level, i, *passage_hash(p))))
                         for i, (level, p) in enumerate(ps)] for ps in parsed]
            yield pa.RecordBatch.from_pydict({
                "thread": batch.column(0), "id": batch.column(1), "role": batch.column(2), "own_text": pa.array(own, pa.string()),
                "passages": pa.array(passages, kind)})

    return messages.select("thread", "id", "role", "text").mapInArrow(
        parse, f"thread bigint, id bigint, role string, own_text string, passages {_PASSAGES}")


def link_quotations(parsed: DataFrame) -> DataFrame:
    """``id``, ``level``, ``place`` and ``quoted_id`` of every quoted passage whose author
    message is found: the last of the same thread that wrote it, before the quoting one."""
    passages = (parsed.where("thread is not null").select("thread", "id", F.explode("passages").alias("p"))
                .select("thread", "id", "p.*").withColumn("own", F.col("level") == 0))
    # Of one message, what it quotes comes before what it writes: it doesn't quote itself.
    found = with_earlier(passages, ["thread", "hash_high", "hash_low"], ["id", "own", "place"],
                         F.when(F.col("own"), F.col("id")), "quoted_id")
    return found.where("not own and quoted_id is not null").select("id", "level", "place", "quoted_id")


def reply_places(ids: DataFrame, parents: DataFrame) -> DataFrame:
    """``id``, ``conversation_id`` (first message up the chain of replies) and ``depth``.

    Chains are followed by doubling: each round replaces a message's known ancestor by
    that one's ancestor, so a chain of a thousand replies takes about ten rounds. Only
    messages that have not reached the first one take part in a round."""
    known = ids.join(parents, "id", "left").select(
        "id", F.coalesce("parent_id", "id").alias("top"), F.col("parent_id").isNotNull().cast("bigint").alias("depth"),
        F.col("parent_id").isNull().alias("done")).checkpoint()
    while known.where("not done").take(1):
        above = known.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"),
                             F.col("done").alias("ended"))
        moved = known.where("not done").select("id", "top", "depth").join(above, "top").select(
            "id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ended").alias("done"))
        known = known.where("done").unionByName(moved).checkpoint()
    return known.select("id", F.col("top").alias("conversation_id"), "depth")


def build_conversations(messages: DataFrame, thread_col: str = "thread_id", id_col: str = "message_id",
                        role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per message, without quotes and in reply order: ``conversation_id``, ``depth``,
    ``message_id``, ``parent_id``, ``role``, ``text`` and ``quoted_ids`` (all messages quoted).

    Ids grow with time. A message answers the latest message quoted at its shallowest
    linked level; rows sorted by conversation, depth and id put every answer after what it
    answers. Messages without a linked quote start a conversation. Null texts count as
    empty, a null thread is a thread of its own without links, rows without id are left
    out, and of rows that repeat an id the one with the smallest thread, role and text
    stays. An empty table gives no rows.
    """
    spark = messages.sparkSession
    ensure_checkpoint_dir(spark, work_root(spark))
    once = messages.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("bigint").alias("id")).agg(F.min(F.struct(
        F.col(thread_col).cast("bigint").alias("thread"), F.col(role_col).cast("string").alias("role"),
        F.col(text_col).cast("string").alias("text"))).alias("m"))
    parsed = parse_messages(once.select("id", "m.*")).checkpoint()
    links = link_quotations(parsed).groupBy("id").agg(
        F.min(F.struct("level", -F.col("quoted_id"))).alias("first"), F.sort_array(F.collect_set("quoted_id")).alias("quoted_ids"))
    links = links.select("id", (-F.col("first.col2")).alias("parent_id"), "quoted_ids").checkpoint()
    places = reply_places(parsed.select("id"), links.select("id", "parent_id"))
    return (parsed.select("id", "role", "own_text").join(places, "id").join(links, "id", "left")
            .select("conversation_id", "depth", F.col("id").alias("message_id"), "parent_id", "role",
                    F.col("own_text").alias("text"), F.coalesce("quoted_ids", F.array().cast("array<bigint>")).alias("quoted_ids"))
            .sort("conversation_id", "depth", "message_id"))
