"""Packing documents into training sequences with best-fit decreasing.

Each task tokenizes its documents and packs them in blocks of bounded size, so
nothing is shuffled and a lost task is simply run again. Documents longer than
a window are first cut into full windows. The rest are placed longest first,
each into the open window with the least room that still holds it. What room
is left at the end of a block is filled by spreading the emptiest windows over
the others, and the last open window becomes sequences whose lengths are
powers of two, which need no padding.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tessera.llm.rows import batched, keyed_texts, tidied

WINDOW = 2048
BLOCK_TOKENS = 4 << 20
END_OF_DOCUMENT = 1
ID_BYTES = 4


@dataclass(slots=True)
class Piece:
    """``length`` ids of document number ``doc`` from id ``start`` on."""

    doc: int
    start: int
    length: int

    def cut(self, length: int) -> Piece:
        """Take the first ``length`` ids off this piece."""
        head = Piece(self.doc, self.start, length)
        self.start += length
        self.length -= length
        return head


class OpenWindows:
    """Windows by remaining room: a segment tree over the rooms 0 to ``window`` counts the open windows below each node."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.by_room: dict[int, list[int]] = {}

    def _add(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.by_room.setdefault(room, []).append(window)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``size``, with that room."""
        node = size + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.by_room[room].pop(), room


def pack_pieces(lengths: Iterable[int], window: int = WINDOW) -> list[list[Piece]]:
    """Sequences of pieces that hold every id of documents with these lengths exactly once."""
    full, rest = [], []
    for doc, length in enumerate(lengths):
        piece = Piece(doc, 0, length)
        while piece.length >= window:
            full.append([piece.cut(window)])
        if piece.length:
            rest.append(piece)
    rest.sort(key=lambda p: -p.length)
    windows: list[list[Piece]] = []
    rooms = OpenWindows(window)
    for piece in rest:
        found = rooms.take(piece.length)
        if found is None:
            windows.append([])
            found = len(windows) - 1, window
        windows[found[0]].append(piece)
        if found[1] > piece.length:
            rooms.put(found[0], found[1] - piece.length)
    return full + fill_up(windows, window)


def fill_up(windows: list[list[Piece]], window: int) -> list[list[Piece]]:
    """Spread the emptiest windows over the room in the others; the last open window ends as powers of two."""
    sizes = [sum(p.length for p in w) for w in windows]
    done = [w for w, size in zip(windows, sizes) if size == window]
    open_ = deque(w for _, w in sorted(((s, w) for s, w in zip(sizes, windows) if s < window), key=lambda x: -x[0]))
    while open_:
        target = open_.popleft()
        room = window - sum(p.length for p in target)
        while room and open_:
            donor = open_[-1]
            piece = donor.pop() if donor[-1].length <= room else donor[-1].cut(room)
            target.append(piece)
            room -= piece.length
            if not donor:
                open_.pop()
        if room:
            done.extend(powers_of_two(target))
        else:
            done.append(target)
    return done


def powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    total = sum(p.length for p in pieces)
    left = deque(pieces)
    out = []
    for bit in reversed(range(total.bit_length())):
        room = total & (1 << bit)
        sequence = []
        while room:
            piece = left.popleft() if left[0].length <= room else left[0].cut(room)
            sequence.append(piece)
            room -= piece.length
        if sequence:
            out.append(sequence)
    return out


#: Byte-level vocabularies spell bytes that are no visible Latin-1 character with letters from U+0100 on.
BYTE_LETTERS = {b: 256 + k for k, b in enumerate([*range(33), *range(127, 161), 173])}


def is_clean(word: str) -> bool:
    """Small letters only, in composed form."""
    return word.isalpha() and word.islower() and unicodedata.is_normalized("NFC", word)


class WordTokenizer:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes.

    The vocabulary never joins characters across white space, nor a letter or
    digit with the stop or comma after it, so each word is tokenized once and
    remembered. Beyond ``most_words`` only the words of the texts at hand stay.
    """

    def __init__(self, path: str, most_words: int = 400_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        #: for words that cleaning and splitting leave as they are
        self.model = self.tokenizer.model
        self.most_words = most_words
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        if len(self.known) > self.most_words:
            self.known = {w: self.known[w] for w in words & self.known.keys()}
        new = words - self.known.keys()
        stopped = [w for w in new if w[-1] in b".," and w[:-1].isalnum()]
        new.difference_update(stopped)
        new.update({w[:-1] for w in stopped} | {w[-1:] for w in stopped})
        tokenize = self.model.tokenize
        other = []
        for word in new - self.known.keys():
            text = word.decode()
            if word.isalpha() or is_clean(text):
                spelt = text if word.isascii() else word.decode("latin-1").translate(BYTE_LETTERS)
                self.known[word] = array("I", [t.id for t in tokenize(spelt)]).tobytes()
            else:
                other.append(text)
        for text, e in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.known[text.encode()] = array("I", e.ids).tobytes()
        for word in stopped:
            self.known[word] = self.known[word[:-1]] + self.known[word[-1:]]

    def encode(self, raws: list[bytes | None]) -> list[bytes]:
        split = [(raw or b"").lower().split() for raw in raws]
        self.learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The process's tokenizer for this vocabulary file."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def slices(batches: Iterator[pa.RecordBatch], most_bytes: int = 4 << 20) -> Iterator[tuple[list, list[bytes | None]]]:
    """Ids and texts of the rows, a few million bytes at a time."""
    keys, raws, held = [], [], 0
    for batch in batches:
        for key, raw in zip(batch.column(0), batch.column(1)):
            keys.append(key.as_py())
            raws.append(raw.as_py())
            held += len(raws[-1] or b"")
            if held >= most_bytes:
                yield keys, raws
                keys, raws, held = [], [], 0
    if keys:
        yield keys, raws


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         window: int = WINDOW, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per piece of a document: where it starts in its document (``start``, ``length``), its ids
    (``token_ids``: little-endian unsigned 32-bit), the document's id count with its end mark
    (``doc_tokens``), and its place (``sequence_id``, ``offset``).

    A NULL or empty text is its end mark alone. Rows that repeat are packed each time; an empty table
    gives no rows. A task holds one block of about ``block_tokens`` ids and the document it is reading.
    """
    schema = pa.schema([
        ("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary()),
        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ])
    end_mark = END_OF_DOCUMENT.to_bytes(ID_BYTES, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        next_sequence = TaskContext.get().partitionId() << 40
        keys: list = []
        texts: list[bytes] = []

        def rows() -> Iterator[tuple]:
            nonlocal next_sequence
            for sequence in pack_pieces([len(t) // ID_BYTES for t in texts], window):
                offset = 0
                for p in sequence:
                    ids = texts[p.doc][p.start * ID_BYTES : (p.start + p.length) * ID_BYTES]
                    yield keys[p.doc], p.start, p.length, ids, len(texts[p.doc]) // ID_BYTES, next_sequence, offset
                    offset += p.length
                next_sequence += 1

        held = 0
        for some_keys, raws in slices(batches):
            keys += some_keys
            for ids in tokenizer.encode(raws):
                texts.append(ids + end_mark)
                held += len(ids) // ID_BYTES + 1
            if held >= block_tokens:
                yield from batched(schema, rows(), weight=lambda r: len(r[3]))
                keys, texts, held = [], [], 0
        yield from batched(schema, rows(), weight=lambda r: len(r[3]))

    return keyed_texts(docs, id_col, text_col).mapInArrow(
        tidied(packed), "id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    ).withColumnRenamed("id", id_col)
