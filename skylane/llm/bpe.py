"""BPE encoding and decoding that reuses content-defined chunks.

A rolling hash over the last eight bytes cuts texts into chunks of about two
kilobytes, so a passage that documents share is cut alike wherever it stands. A
chunk is encoded when it is first met and its tokens are then reused, and so are those
of single words. A cut can fall anywhere, also within a word or a character: the
word that spans a join of two chunks is put together and encoded anew, which makes
the tokens equal those of the whole text.

This holds for tokenizers that treat words between white space independently;
``Encoder`` checks that and refuses others. Each task keeps its own caches, of bounded
size, and nothing is shuffled.

Null and empty texts have no tokens and decode to an empty text. Repeated rows are
encoded alike. Columns besides the id and the text are not read.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.llm import textarrays as T

_MARK = "\x01"
CHUNK_BITS = 11             # a chunk has about 2 ** 11 bytes
CHUNK_CACHE = 16_000_000    # bytes of chunks, with their tokens, that a task keeps
WORD_CACHE = 250_000        # encoded words that a task keeps
_encoders: dict[str, "Encoder"] = {}
_decoders: dict[str, "Decoder"] = {}


def cuts(data: np.ndarray, bits: int = CHUNK_BITS) -> np.ndarray:
    """Positions where a chunk ends: the hash of the eight bytes before has ``bits`` leading zeros."""
    found = []
    for i in range(min(8, max(len(data) - 7, 0))):
        window = data[i:i + (len(data) - i) // 8 * 8].view("<u8")
        h = window * np.uint64(0x9E3779B97F4A7C15)
        found.append(np.flatnonzero((h ^ (h << np.uint64(29))) >> np.uint64(64 - bits) == 0) * 8 + i + 8)
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)


class Encoder:
    """A tokenizer with caches of the words and chunks it has encoded."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # A task has one core, and each further thread would hold memory of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        one, two, both = (self._tokens(t) for t in ("ab", "cd", "\n ab  cd "))
        if one + two != both:
            raise ValueError(f"{path}: white space is part of this tokenizer's tokens")
        self.mark = self._tokens(_MARK)
        self.ids: dict[bytes, bytes] = {}    # a word's tokens as 32-bit numbers
        self.chunks: dict[bytes, tuple] = {}
        self.held = 0

    def _tokens(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def learn(self, words: set[bytes]) -> None:
        """Encode the words that aren't cached, hundreds in one text with a mark between them."""
        new = [w for w in words if w not in self.ids]
        if len(self.ids) + len(new) > WORD_CACHE:
            self.ids.clear()   # all at once: scattered survivors would keep the memory from being returned
            new = list(words)
        mark = _MARK.encode()
        alone = [w for w in new if mark in w] if len(self.mark) == 1 else new
        for w in alone:
            self.ids[w] = np.array(self._tokens(w.decode()), "<i4").tobytes()
        new = [w for w in new if mark not in w] if len(self.mark) == 1 else []
        groups = [new[i:i + 300] for i in range(0, len(new), 300)]
        texts = [f" {_MARK} ".join([w.decode() for w in g]) for g in groups]
        for g, e in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(e.ids, "<i4")
            at = np.flatnonzero(ids == self.mark[0]).tolist()
            raw = ids.tobytes()
            for w, lo, hi in zip(g, [-1, *at], [*at, len(ids)], strict=True):
                self.ids[w] = raw[4 * lo + 4:4 * hi]

    def encode(self, b: T.Block) -> list[bytes]:
        """Token numbers of every document in a block."""
        raw, cut = b.data.tobytes(), cuts(b.data)
        plan, fresh, words = [], {}, set()
        for lo, hi in zip(b.offsets[:-1].tolist(), b.offsets[1:].tolist()):
            inner = cut[np.searchsorted(cut, lo, "right"):np.searchsorted(cut, hi, "left")].tolist()
            parts, left = [], b""
            for s, e in zip([lo, *inner], [*inner, hi]):
                chunk = raw[s:e]
                known = self.chunks.get(chunk) or fresh.get(chunk)
                if known is None:
                    known = fresh[chunk] = _split(chunk)
                    words.update(known[1])
                head, _, tail = known[:3]
                if tail is None:     # no white space: the word goes on
                    left += head
                    continue
                join = left + head   # the word across the join is encoded anew
                if join:
                    words.add(join)
                    parts.append(join)
                parts.append(known)
                left = tail
            if left:
                words.add(left)
                parts.append(left)
            plan.append(parts)
        self.learn(words)
        ids = self.ids.__getitem__
        done = {id(k): b"".join(map(ids, k[1])) for k in fresh.values()}
        out = [b"".join([ids(p) if isinstance(p, bytes) else p[3] if len(p) > 3 else done[id(p)] for p in parts])
               for parts in plan]
        for chunk, k in fresh.items():
            encoded = done[id(k)]
            if self.held > CHUNK_CACHE:
                self.chunks.clear()
                self.held = 0
            self.chunks[chunk] = (k[0], (), k[2], encoded)
            self.held += len(chunk) + len(encoded)
        return out


def _split(chunk: bytes) -> tuple[bytes, list[bytes], bytes | None]:
    """What belongs to a word begun before, the chunk's whole words, and a word that may go on."""
    words = chunk.split()
    if len(words) == 1 and len(words[0]) == len(chunk):
        return chunk, [], None
    head = words.pop(0) if words and not T.SPACE[chunk[0]] else b""
    tail = words.pop() if words and not T.SPACE[chunk[-1]] else b""
    return head, words, tail


class Decoder:
    """Decodes many documents at once; tokenizers with a decoder of their own go through the library."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.joined = tokenizer.decoder is None   # then tokens are joined by spaces
        vocab = tokenizer.get_vocab(with_added_tokens=True)
        pieces = [b""] * (max(vocab.values(), default=-1) + 1)
        for token, i in vocab.items():
            pieces[i] = token.encode() + b" "
        self.length = np.array([len(p) for p in pieces], np.int64)
        self.first = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Texts of the documents whose tokens lie between consecutive ``ends``."""
        if not self.joined:
            docs = [ids[lo:hi].tolist() for lo, hi in zip(ends[:-1], ends[1:])]
            return pa.array(self.tokenizer.decode_batch(docs, skip_special_tokens=False), pa.string())
        n = self.length[ids]
        n[ends[1:][np.diff(ends) > 0] - 1] -= 1   # no space after a document's last token
        total = np.concatenate(([0], np.cumsum(n)))
        at = np.repeat(self.first[ids] - total[:-1], n) + np.arange(total[-1])
        return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(total[ends].astype(np.int32)),
                                           pa.py_buffer(self.bytes[at]))


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                      decode: bool = True) -> DataFrame:
    """``ids`` (array of int) and, with ``decode``, their text as ``decoded`` for each document.

    ``tokenizer`` is the path of a tokenizer's JSON file, present on every worker. The
    result equals encoding each whole text without special tokens, and decoding that.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches):
        encoder = _encoder(tokenizer)
        if decode and tokenizer not in _decoders:
            _decoders[tokenizer] = Decoder(encoder.tokenizer)
        for batch in batches:
            for b in T.blocks(batch.column(1), 1 << 20):
                docs_ids = encoder.encode(b)
                ends = np.cumsum([0, *map(len, docs_ids)]) // 4
                ids = np.frombuffer(b"".join(docs_ids), "<i4")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(b.first, len(b)),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
                     *([_decoders[tokenizer].decode(ids, ends)] if decode else [])], ["id", "ids", "decoded"][:3 if decode else 2])

    kind = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(run, f"id {kind}, ids array<int>" + ", decoded string" * decode).withColumnRenamed("id", id_col)


def _encoder(tokenizer: str) -> Encoder:
    if tokenizer not in _encoders:
        _encoders[tokenizer] = Encoder(tokenizer)
    return _encoders[tokenizer]


def packed_tokens(docs: DataFrame, tokenizer: str, width: int = 2, text_col: str = "text") -> DataFrame:
    """Each document's token numbers as ``tokens``: little-endian integers of ``width`` bytes, as flat files hold them.

    Tokens are encoded and packed in one step, so a task needs one Python process. ``width`` must hold the largest number.
    """
    def run(batches):
        encoder = _encoder(tokenizer)
        if encoder.tokenizer.get_vocab_size() > 1 << 8 * width:
            raise ValueError(f"{width} bytes are too few for this tokenizer's tokens")
        for batch in batches:
            for b in T.blocks(batch.column(0), 1 << 20):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([np.frombuffer(ids, "<i4").astype(f"<u{width}").tobytes() for ids in encoder.encode(b)], pa.binary())],
                    ["tokens"])

    return docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "tokens binary")
