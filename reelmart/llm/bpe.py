"""Byte-level BPE encoding that reuses chunks shared between documents.

Texts are cut where a rolling hash of the last characters says so, so a passage that
occurs in many documents is cut alike in all of them, and a task encodes each
distinct chunk once. An arbitrary cut may fall inside a word. A chunk is therefore
stored as the tokens of its inner part, from the first to the last place where the
tokenizer is sure to split (a space after a visible character), plus the text on
either side. When chunks are joined, the text around each join is encoded anew from
sure split to sure split. If a chunk has none, the stretch grows over the following
chunks. The ids then agree exactly with encoding the whole text at once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from reelmart.llm.common import map_texts, read_table

#: The split rule of byte-level BPE vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Chunks are about ``1 << CHUNK_BITS`` characters long and at least ``CHUNK_LEAST``.
CHUNK_BITS, CHUNK_LEAST = 10, 256
#: Characters of distinct chunks that a task remembers before it starts afresh.
REMEMBERED = 8 << 20


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes
    stand for themselves, the others for the letters from 256 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizer:
    """A byte-level BPE vocabulary with exact chunked encoding."""

    def __init__(self, definition: str) -> None:
        """``definition`` is the JSON text of a tokenizer file without normalizer or prefix
        space, whose ids follow the order of its merges."""
        spec = json.loads(definition)
        split, vocab = spec["pre_tokenizer"], spec["model"]["vocab"]
        if spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError("only plain byte-level tokenizers are supported")
        merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if any(a >= b for a, b in zip(merged, merged[1:])):
            raise ValueError("token ids do not follow the order of merges")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in special}
        self._bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._pieces = [b""] * (1 + max([*ranks.values(), *special.values()]))
        for piece, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self._pieces[i] = piece
        self._printed = np.array([b"%d," % i for i in range(len(self._pieces))])
        self._chunks: dict[str, tuple[str, np.ndarray, str]] = {}
        self._held = 0

    def encode_whole(self, text: str) -> np.ndarray:
        """Token ids of ``text`` without any reuse."""
        return self._bpe.encode_to_numpy(text, allowed_special="all")

    def _chunk(self, chunk: str) -> tuple[str, np.ndarray, str]:
        """Text before the first sure split, ids up to the last one, and text after it."""
        known = self._chunks.get(chunk)
        if known is None:
            if self._held > REMEMBERED:
                self._chunks.clear()
                self._held = 0
            first = chunk.find(" ", 1)
            while first > 0 and chunk[first - 1].isspace():
                first = chunk.find(" ", first + 1)
            last = chunk.rfind(" ", 1)
            while last > 0 and chunk[last - 1].isspace():
                last = chunk.rfind(" ", 1, last)
            known = ((chunk, np.zeros(0, np.uint32), "") if first < 1 or last <= first else
                     (chunk[:first], self.encode_whole(chunk[first:last]), chunk[last:]))
            self._chunks[chunk] = known
            self._held += len(chunk)
        return known

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``, equal to those of :meth:`encode_whole`."""
        parts, open_text, start = [], "", 0
        for end in [*chunk_ends(text), len(text)]:
            head, inner, tail = self._chunk(text[start:end])
            start = end
            if len(inner):
                parts += [self.encode_whole(open_text + head), inner]
                open_text = tail
            else:
                open_text += head
        parts.append(self.encode_whole(open_text))
        return np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for, special tokens included."""
        return b"".join(map(self._pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def printed(self, ids: np.ndarray) -> bytes:
        """Decimal ids joined by commas."""
        return self._printed[ids].tobytes().translate(None, b"\0")[:-1]


def chunk_ends(text: str) -> list[int]:
    """Where a rolling hash over the last eight characters cuts ``text``."""
    if len(text) <= CHUNK_LEAST:
        return []
    rolled = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    for width, factor in ((1, 0x9E3779B1), (2, 0x85EBCA6B), (4, 0xC2B2AE35)):
        rolled = rolled[width:] + rolled[:-width] * np.uint32(factor)
    cuts = np.flatnonzero((rolled * np.uint32(0x27D4EB2F)) >> np.uint32(32 - CHUNK_BITS) == 0) + 8
    ends, last = [], 0
    for cut in cuts.tolist():
        if cut - last >= CHUNK_LEAST and cut < len(text):
            ends.append(cut)
            last = cut
    return ends


#: Tokenizers of this worker process, by their definition's digest.
_LOADED: dict[str, Tokenizer] = {}


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                     with_ids: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Encode and decode every document: ``id_col``, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by commas), ``decoded_sha256`` and, unless left out, ``ids``. The
    columns named in ``keep`` follow as they are.

    ``tokenizer_file`` is read once, by the caller's process, and sent to the tasks. Null
    and empty texts have no tokens. Repeated rows give repeated results, rows without id
    keep a null id, and an empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    key = hashlib.sha256(definition.encode()).hexdigest()
    sent = docs.sparkSession.sparkContext.broadcast(definition)  # a vocabulary file: a few MB

    def work(ids: list, texts: list) -> Iterator[dict]:
        bpe = _LOADED.get(key)
        if bpe is None:
            bpe = _LOADED[key] = Tokenizer(sent.value)
        encoded = [bpe.encode(t.decode("utf-8", "replace")) for t in texts]
        sha = lambda data: hashlib.sha256(data).hexdigest()
        columns = {
            "id": pa.array(ids, pa.int64()), "n_tokens": pa.array([len(e) for e in encoded], pa.int64()),
            "ids_sha256": pa.array([sha(bpe.printed(e)) for e in encoded], pa.string()),
            "decoded_sha256": pa.array([sha(bpe.decode(e).encode()) for e in encoded], pa.string())}
        if with_ids:
            flat = np.concatenate(encoded).astype(np.int32)
            starts = np.cumsum([0, *map(len, encoded)]).astype(np.int32)
            columns["ids"] = pa.ListArray.from_arrays(pa.array(starts), pa.array(flat))
        yield columns

    schema = "id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return map_texts(docs, id_col, text_col, schema, work, keep=keep).withColumnRenamed("id", id_col)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, with its decoded text's digest."""
    return encode_documents(read_table(spark, tables_dir, "documents"), default_tokenizer(), with_ids=False)
