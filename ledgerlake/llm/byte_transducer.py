"""Byte-level BPE for rank files, as a finite-state transducer that is determinised while it runs.

Merging leaves a row of tokens exactly if it leaves every two neighbours as they
are. Read byte by byte, that rule is a nondeterministic transducer: its states
are the last token and the spelling begun after it, and the end of a spelling
may start the next token if the two get along. Determinised, a state holds all
paths still open, and after each byte exactly one token can end there. A path
ends once no token continues its spelling, so all open paths soon agree on the
tokens further back; these leave, and only a bounded stretch of text is ever
waiting, however long a piece is. States are built when first reached.

Decoding feeds the bytes of the tokens to an incremental UTF-8 decoder, which
holds back only the bytes of a character not yet complete.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.bpe_codec import Remembered

# How texts are split before merging; no token reaches across two pieces.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# White space that makes a piece of its own: all but the plain space in front of a word.
GAP = regex.compile(r"\p{White_Space}+(?!\P{White_Space})|[^\P{White_Space} ]")
WORDS_AT_ONCE = 1 << 14
# What one worker keeps at most: states, pairs of neighbours, and bytes of remembered words.
STATES = 200_000
PAIRS = 400_000
WORD_BYTES = 128 << 20
LATER = 1 << 62
# Bytes read before the tokens that all paths agree on leave.
WINDOW = 512
# A path is one integer: the last token plus one above (0: none yet), the spelling begun after it below.
NODE_BITS = 24
NODE = (1 << NODE_BITS) - 1


class State(dict):
    """The next state by byte. ``paths`` holds last token and spelling begun of each open path, ``token`` what can end here."""

    __slots__ = ("machine", "paths", "token")

    def __missing__(self, byte: int) -> State:
        self[byte] = following = self.machine.follow(self.paths, byte)
        return following


class ByteTransducer:
    """Encoder and decoder for a file of base64 tokens and their ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.rank = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.spelling = {r: token for token, r in self.rank.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.next: dict[int, int] = {}
        self.token: dict[int, int] = {}
        self.depth = [0]
        for token, r in sorted(self.rank.items(), key=lambda item: item[1]):
            if len(token) == 1 or self._split_last(token, r):
                self._spell(token, r)
        self.fitting: dict[int, bool] = {}
        self.states: dict[tuple, State] = {}
        self.number = {r: str(r) for r in self.spelling}
        # Ids of words that follow a space, and of other stretches of text.
        self.spaced = Remembered(lambda word: self.encode_stretch(" " + word), WORD_BYTES)
        self.other = Remembered(self.encode_stretch, WORD_BYTES // 8)

    def _split_last(self, token: bytes, rank: int) -> bool:
        """Note which two tokens merge into this one last; False if merging never makes it."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranks = [self.rank.get(a + b, LATER) for a, b in zip(parts, parts[1:])]
            at = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[at] == LATER:
                return False
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        left, right = (self.rank[p] for p in parts)
        if any(len(p) > 1 and self.rank[p] > rank for p in parts):
            raise ValueError(f"token {rank} ranks before a part of its own")
        self.halves[rank] = left, right
        return True

    def _spell(self, token: bytes, rank: int) -> None:
        node = 0
        for depth, byte in enumerate(token, 1):
            node = self.next.setdefault(node << 8 | byte, len(self.depth))
            if node == len(self.depth):
                self.depth.append(depth)
        self.token[node] = rank

    def _made(self, token: int) -> int:
        return token if token in self.halves else -1

    def fits(self, left: int, right: int) -> bool:
        """Whether merging leaves two tokens as they are side by side.

        Undoing their merges, latest first, passes every pair of parts that
        ever met at the border. Had such a pair a merge that came before the
        next merge of either part, the border would have gone.
        """
        left_until = right_until = LATER
        while True:
            across = self.rank.get(self.spelling[left] + self.spelling[right], LATER)
            if across < left_until and across <= right_until and across != LATER:
                return False
            left_made, right_made = self._made(left), self._made(right)
            if left_made > right_made:
                left_until, left = left, self.halves[left][1]
            elif right_made >= 0:
                right_until, right = right, self.halves[right][0]
            else:
                return True

    def follow(self, paths: tuple[int, ...], byte: int) -> State:
        """Read one byte on every open path."""
        following, tokens, fitting = self.next, self.token, self.fitting
        moved, ended = [], None
        for path in paths:
            node = path & NODE
            reached = following.get(node << 8 | byte)
            if reached is None:
                continue
            moved.append(path - node + reached)
            if ended is None and reached in tokens:
                token = tokens[reached]
                pair = path - node + token
                fit = fitting.get(pair)
                if fit is None:
                    if len(fitting) >= PAIRS:
                        fitting.clear()
                    fit = fitting[pair] = path <= NODE or self.fits((path >> NODE_BITS) - 1, token)
                if fit:
                    ended = token
        moved.append(ended + 1 << NODE_BITS)
        return self.state(tuple(moved), ended)

    def state(self, paths: tuple[int, ...], token: int | None) -> State:
        found = self.states.get(paths)
        if found is None:
            if len(self.states) >= STATES:
                self.forget_states()
            found = self.states[paths] = State()
            found.machine, found.paths, found.token = self, paths, token
        return found

    def forget_states(self) -> None:
        """Drop all states and their links; the paths in hand lead on to new ones."""
        for state in self.states.values():
            state.clear()
        self.states.clear()

    def forget(self) -> None:
        """Give back what was remembered of the words seen so far; the states stay for further texts."""
        self.spaced.clear()
        self.other.clear()

    def transduce(self, data: bytes) -> Iterator[list[int]]:
        """Token ids of one piece, group by group, once no later byte can change them."""
        state, ends = self.state((0,), None), []
        for at in range(0, len(data), WINDOW):
            for byte in data[at : at + WINDOW]:
                state = state[byte]
                ends.append(state.token)
            settled = len(ends)
            if at + WINDOW < len(data):
                # Follow all open paths back to where they part.
                places = {settled - self.depth[path & NODE] for path in state.paths}
                while len(places) > 1:
                    last = max(places)
                    places.remove(last)
                    places.add(last - len(self.spelling[ends[last - 1]]))
                settled = places.pop()
            found, back = [], settled
            while back:
                found.append(ends[back - 1])
                back -= len(self.spelling[found[-1]])
            yield found[::-1]
            del ends[:settled]

    def encode_stretch(self, text: str) -> bytes:
        """Ids of some text that begins and ends with a piece, as 32-bit integers."""
        ids = array("I")
        for piece in [text] if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()) else SPLIT.findall(text):
            data = piece.encode()
            # A piece that is itself a token stays whole, even if merging would not make it.
            whole = self.rank.get(data)
            for found in self.transduce(data) if whole is None else [(whole,)]:
                ids.extend(found)
        return ids.tobytes()

    def encode_blocks(self, text: str) -> Iterator[bytes]:
        """Ids of a text as blocks of 32-bit integers.

        A single space between two words belongs to the second one, so such
        words are encoded each for itself, and repeated ones only once.
        """
        at, found, held = 0, [], 0
        for gap in chain(GAP.finditer(text), [None]):
            first, *words = text[at : gap.start() if gap else len(text)].split(" ")
            if first:
                found.append(self.other[first])
            for i in range(0, len(words), WORDS_AT_ONCE):
                found.append(b"".join(map(self.spaced.__getitem__, words[i : i + WORDS_AT_ONCE])))
            if gap:
                found.append(self.other[gap.group()])
                at = gap.end()
            held += len(words) + 2
            if held > WORDS_AT_ONCE:
                yield b"".join(found)
                found, held = [], 0
        yield b"".join(found)

    def encode(self, text: str) -> list[int]:
        return array("I", b"".join(self.encode_blocks(text))).tolist()

    def decode_blocks(self, blocks: Iterable[bytes]) -> Iterator[str]:
        """Text of blocks of ids; bytes that are no UTF-8 come out as lone surrogates and so survive."""
        decoder = codecs.getincrementaldecoder("utf-8")("surrogateescape")
        for block in blocks:
            yield decoder.decode(b"".join(map(self.spelling.__getitem__, array("I", block))))
        yield decoder.decode(b"", True)

    def decode(self, ids: Iterable[int]) -> str:
        return "".join(self.decode_blocks([array("I", ids).tobytes()]))


@lru_cache(1)
def load_transducer(path: str) -> ByteTransducer:
    """One transducer per worker process."""
    return ByteTransducer(path)


def encode_documents(docs: DataFrame, ranks: str, keep_ids: bool = True) -> DataFrame:
    """Encode every text and decode it again.

    Returns one row per document: doc_id, n_tokens, ids_sha256 (over the ids as
    decimal numbers joined by commas), decoded_sha256 (over the decoded bytes)
    and, with ``keep_ids``, the ids. A null text counts as empty and has no
    tokens; repeated rows are encoded each; other columns are ignored.
    ``ranks`` is the path of a rank file that every worker can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_transducer(ranks)
        for batch in batches:
            rows = [_encoded(coder, text.as_py() or "", keep_ids) for text in batch.column("text")]
            columns = [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(fields)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *(f.name for f in fields)])
        coder.forget()

    fields = [pa.field("n_tokens", pa.int64()), pa.field("ids_sha256", pa.string()), pa.field("decoded_sha256", pa.string())]
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    if keep_ids:
        fields.append(pa.field("ids", pa.list_(pa.int32())))
        schema += ", ids array<int>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def _encoded(coder: ByteTransducer, text: str, keep_ids: bool) -> tuple:
    numbers, decoded, kept, count = hashlib.sha256(), hashlib.sha256(), array("i"), 0

    def blocks() -> Iterator[bytes]:
        nonlocal count
        for block in coder.encode_blocks(text):
            ids = array("I", block)
            if ids:
                numbers.update(("," * (count > 0) + ",".join(map(coder.number.__getitem__, ids))).encode())
            count += len(ids)
            if keep_ids:
                kept.frombytes(block)
            yield block

    for part in coder.decode_blocks(blocks()):
        decoded.update(part.encode("utf-8", "surrogateescape"))
    found = count, numbers.hexdigest(), decoded.hexdigest()
    return (*found, kept) if keep_ids else found
