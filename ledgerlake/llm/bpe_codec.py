"""Byte-level BPE encoding and decoding as a streaming transducer with bounded lookahead.

A merge can only be influenced by text to its right through a chain of
earlier-ranked merges, each starting where the previous one ends. The longest
such chain follows from the merge list alone (:func:`sufficient_lookahead`).
A token that ends at least that many symbols before the end of the text seen
so far is final, so an unbroken run of any length is encoded through a window
of fixed size. Decoding keeps only the bytes of a character not yet complete.

Words repeat, so each worker remembers the ids of recent white-space separated
chunks in a table of bounded size; a chunk's ids never depend on other chunks.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_END = "</w>"
# What one worker remembers of chunks and of the words in them at most, in bytes.
CHUNK_BYTES = 96 << 20
WORD_BYTES = 64 << 20
# Two objects' headers and their place in a table.
ENTRY_BYTES = 180
IDS_PER_BLOCK = 1 << 16

# A merge is one integer: its rank above, the id of the merged token below.
ID_BITS = 24
ID_MASK = (1 << ID_BITS) - 1
NO_MERGE = 1 << 62

# Python counts these four control characters as white space; Unicode does not.
SEPARATOR_CONTROLS = "\x1c\x1d\x1e\x1f"
WHITE_SPACE = regex.compile(rf"[^\S{SEPARATOR_CONTROLS}]+")


@lru_cache(1)
def byte_letters() -> list[str]:
    """The printable character standing for each byte: itself where printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[int, int, int]]) -> int:
    """Symbols to the right of a boundary that can decide whether a token ends there.

    ``merges`` lists (left, right, merged) token ids by rank. Whether a merge
    applies depends on its right token being complete and not being taken by
    an earlier merge whose left part is a right-hand end of that token, which
    in turn depends on what lies further right. ``beyond[x]`` is the farthest
    reach of any earlier merge that starts with ``x``.
    """
    length: dict[int, int] = {}
    parts: dict[int, int] = {}
    beyond: dict[int, int] = {}
    most = 0
    for left, right, merged in merges:
        reach, end = 0, right
        while end is not None:
            reach = max(reach, beyond.get(end, 0))
            end = parts.get(end)
        needed = length.get(right, 1) + reach
        beyond[left] = max(beyond.get(left, 0), needed)
        length[merged] = length.get(left, 1) + length.get(right, 1)
        parts.setdefault(merged, right)
        most = max(most, needed)
    return most


class Remembered(dict):
    """Results of a function by argument, computed on first use and kept within a number of bytes."""

    def __init__(self, compute: Callable[[str], bytes], limit: int):
        super().__init__()
        self.compute, self.limit, self.held = compute, limit, 0

    def __missing__(self, key: str) -> bytes:
        value = self.compute(key)
        size = ENTRY_BYTES + len(key) * (1 if key.isascii() else 2) + len(value)
        if size < self.limit // 100:
            self.held += size
            if self.held > self.limit:
                self.clear()
                self.held = size
            self[key] = value
        return value

    def clear(self) -> None:
        super().clear()
        self.held = 0


class BpeCodec:
    """Encoder and decoder for a tokenizer file with byte-level BPE and word-end symbols."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != WORD_END:
            raise ValueError(f"{path} is not a BPE vocabulary with {WORD_END} word ends")
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token = {i: t for t, i in (self.vocab | self.special).items()}
        letters = byte_letters()
        self.inner = [self.vocab[c] for c in letters]
        self.final = [self.vocab[c + WORD_END] for c in letters]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        merges = [(self.vocab[a], self.vocab[b], self.vocab[a + b]) for a, b in pairs]
        self.rank = {(a, b): r << ID_BITS | m for r, (a, b, m) in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges)
        longest = max(len(t.removesuffix(WORD_END)) for t in self.vocab)
        self.window = 2 * (self.lookahead + longest)
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.size = {i: len(t.removesuffix(WORD_END)) for t, i in self.vocab.items()}
        self.known = Remembered(self._encode_chunk, CHUNK_BYTES)
        self.words = Remembered(lambda word: array("I", self.encode_word(word.encode())).tobytes(), WORD_BYTES)
        self.spelling = {i: t.encode() for i, t in self.token.items()}
        self.letter_byte = {c: b for b, c in enumerate(letters)}

    def forget(self) -> None:
        """Give back what was remembered of the texts seen so far."""
        self.known.clear()
        self.words.clear()

    def _merge(self, ids: list[int]) -> list[int]:
        """Merge the earliest-ranked adjacent pair, leftmost first, until none is left."""
        rank = self.rank
        ranks = [rank.get(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != NO_MERGE:
            i = ranks.index(best)
            ids[i : i + 2] = [best & ID_MASK]
            del ranks[i]
            if i:
                ranks[i - 1] = rank.get((ids[i - 1], ids[i]), NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank.get((ids[i], ids[i + 1]), NO_MERGE)
        return ids

    def encode_word(self, data: bytes) -> Iterator[int]:
        """Token ids of one unbroken word, emitted as soon as later bytes cannot change them."""
        start, n, inner = 0, len(data), self.inner
        while n - start > self.window:
            done = start
            for t in self._merge([inner[b] for b in data[start : start + self.window]]):
                if done + self.size[t] + self.lookahead > start + self.window:
                    break
                done += self.size[t]
                yield t
            start = done
        ids = [inner[b] for b in data[start:]]
        ids[-1] = self.final[data[-1]]
        yield from self._merge(ids)

    def _encode_chunk(self, chunk: str) -> bytes:
        if not chunk.isascii():
            # Letter by letter: a capital sigma becomes the same letter wherever it stands.
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        chunk = chunk.lower()
        pieces = [chunk] if chunk.isalpha() else self.pieces.findall(chunk)
        return b"".join(map(self.words.__getitem__, pieces))

    def encode_blocks(self, text: str) -> Iterator[bytes]:
        """Ids of a text as blocks of little-endian unsigned 32-bit integers."""
        known = self.known
        for part in self.specials.split(text) if any(t in text for t in self.special) else [text]:
            if part in self.special:
                yield array("I", [self.special[part]]).tobytes()
                continue
            controls = any(c in part for c in SEPARATOR_CONTROLS)
            chunks = WHITE_SPACE.split(part) if controls else part.split()
            for at in range(0, len(chunks), IDS_PER_BLOCK):
                yield b"".join(map(known.__getitem__, chunks[at : at + IDS_PER_BLOCK]))

    def encode(self, text: str) -> list[int]:
        return array("I", b"".join(self.encode_blocks(text))).tolist()

    def decode_blocks(self, blocks: Iterable[bytes]) -> Iterator[bytes]:
        """The vocabulary's spelling of the tokens, separated by spaces, in UTF-8, block by block."""
        first = True
        for block in blocks:
            spelled = b" ".join(map(self.spelling.__getitem__, array("I", block)))
            if spelled:
                yield spelled if first else b" " + spelled
                first = False

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(self.decode_blocks([array("I", ids).tobytes()])).decode()

    def readable(self, ids: Iterable[int]) -> Iterator[str]:
        """Plain text of a stream of ids; a character is emitted once its last byte has arrived."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            token = self.token[i]
            if token in self.special:
                yield state.decode(b"", True) + token
                state.reset()
                continue
            ends = token.endswith(WORD_END)
            data = bytes(self.letter_byte[c] for c in token.removesuffix(WORD_END))
            yield state.decode(data, ends) + " " * ends
        yield state.decode(b"", True)


@lru_cache(2)
def load_codec(path: str) -> BpeCodec:
    """One codec per worker process and tokenizer file."""
    return BpeCodec(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, tokenizer: str, keep_ids: bool = True) -> DataFrame:
    """Encode every text and decode it again.

    Returns one row per document: doc_id, n_tokens, ids_sha256 (over the ids as
    little-endian 32-bit integers), decoded_sha256 (over the decoded text in
    UTF-8) and, with ``keep_ids``, the ids. A null text counts as empty and has
    no tokens; repeated rows are encoded each; other columns are ignored.
    ``tokenizer`` is the path of a tokenizer file that every worker can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(tokenizer)
        for batch in batches:
            counts, ids_sha, text_sha, kept = [], [], [], []
            for text in batch.column("text"):
                blocks = list(codec.encode_blocks(text.as_py() or ""))
                of_ids, of_text = hashlib.sha256(), hashlib.sha256()
                for block in blocks:
                    of_ids.update(block)
                for piece in codec.decode_blocks(blocks):
                    of_text.update(piece)
                counts.append(sum(map(len, blocks)) // 4)
                ids_sha.append(of_ids.hexdigest())
                text_sha.append(of_text.hexdigest())
                if keep_ids:
                    kept.append(array("i", b"".join(blocks)))
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": pa.array(ids_sha, pa.string()),
                "decoded_sha256": pa.array(text_sha, pa.string()),
            }
            if keep_ids:
                columns["ids"] = pa.array(kept, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)
        codec.forget()

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, schema + (", ids array<int>" if keep_ids else "")
    )
