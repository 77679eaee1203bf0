"""Licence notices found through a positional index of rare words.

One pass over the corpus counts in how many documents each licence word
occurs. Each document then looks up its rarest licence words only; a notice is
a candidate where several of them stand at the notice's relative positions, and
counts once its key phrases stand there in full.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.license_notices import NAMING_PHRASES, NOTICES
from tessera.llm.rows import batched, keyed_texts
from tessera.llm.words import words_of

RARE_WORDS = 16
SLACK = 3  # words that may be missing or added between two rare words


@dataclass(frozen=True)
class Notice:
    label: str
    words: tuple[bytes, ...]
    phrases: tuple[tuple[bytes, ...], ...]


def notices(wording: Mapping[str, Sequence[tuple[str, Sequence[str]]]] = NOTICES) -> list[Notice]:
    return [
        Notice(label, tuple(words_of(text.encode())), tuple(tuple(words_of(p.encode())) for p in phrases))
        for label, texts in wording.items()
        for text, phrases in texts
    ]


class RareWordIndex:
    """Where each licence word stands in the notices, with its inverse document frequency."""

    def __init__(self, known: Sequence[Notice], naming: Mapping[str, str], documents: int, holding: Mapping[bytes, int]):
        self.notices = known
        self.idf = {
            w: math.log((documents + 1) / (holding.get(w, 0) + 1))
            for w in {w for n in known for w in n.words} | {w for p in naming for w in words_of(p.encode())}
        }
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for k, notice in enumerate(known):
            for place, word in enumerate(notice.words):
                self.postings[word].append((k, place))
        self.naming = []
        for text, label in naming.items():
            phrase = tuple(words_of(text.encode()))
            rarest = max(range(len(phrase)), key=lambda i: self.idf[phrase[i]])
            self.naming.append((phrase, rarest, label))
        #: a notice or phrase can only be there with one of its two rarest words
        self.anchors = {phrase[rarest] for phrase, rarest, _ in self.naming}
        for notice in known:
            self.anchors.update(sorted(set(notice.words), key=lambda w: (-self.idf[w], w))[:2])

    def scan(self, words: list[bytes]) -> tuple[list[int], set[str], dict[str, float]]:
        """Starts of the naming phrases, their labels, and each notice's label with the share of its wording found."""
        present = self.anchors.intersection(words)
        if not present:
            return [], set(), {}
        rare = set(sorted(self.idf.keys() & set(words), key=lambda w: (-self.idf[w], w))[:RARE_WORDS]) | present
        places: dict[bytes, list[int]] = defaultdict(list)
        for i, word in enumerate(words):
            if word in rare:
                places[word].append(i)
        starts, named = [], set()
        for phrase, rarest, label in self.naming:
            for i in places.get(phrase[rarest], ()):
                at = i - rarest
                if at >= 0 and tuple(words[at : at + len(phrase)]) == phrase:
                    starts.append(at)
                    named.add(label)
        return starts, named, self._notices(words, places)

    def _notices(self, words: list[bytes], places: Mapping[bytes, list[int]]) -> dict[str, float]:
        votes: dict[tuple[int, int], set[bytes]] = defaultdict(set)
        for word, found in places.items():
            for notice, place in self.postings.get(word, ()):
                for i in found:
                    votes[notice, i - place].add(word)
        scores: dict[str, float] = {}
        for (k, at), agreeing in votes.items():
            notice = self.notices[k]
            nearby = set(agreeing).union(*(votes.get((k, at + s), ()) for s in range(-SLACK, SLACK + 1) if s))
            if len(nearby) < min(2, len(set(notice.words))):
                continue
            region = words[max(0, at - SLACK) : max(0, at + len(notice.words) + SLACK)]
            if all(holds(region, p) for p in notice.phrases):
                share = sum((Counter(notice.words) & Counter(region)).values()) / len(notice.words)
                if share >= 0.5:
                    scores[notice.label] = max(scores.get(notice.label, 0.0), share)
        return scores


def holds(words: Sequence[bytes], phrase: tuple[bytes, ...]) -> bool:
    return any(tuple(words[i : i + len(phrase)]) == phrase for i, w in enumerate(words) if w == phrase[0])


def document_frequencies(docs: DataFrame, vocabulary: frozenset[bytes], text_col: str = "text") -> tuple[int, dict[bytes, int]]:
    """Number of rows, and of rows whose text holds each word of the vocabulary. One row per word reaches the driver."""
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts[b""] += batch.num_rows
            for raw in batch.column(0):
                counts.update(vocabulary.intersection(words_of(raw.as_py())))
        yield from batched(schema, counts.items())

    sums = (
        docs.select(F.col(f"`{text_col}`").cast("binary").alias("raw"))
        .mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    )
    counts = {bytes(r["word"]): r["n"] for r in sums.collect()}
    return counts.pop(b"", 0), counts


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  wording: Mapping[str, Sequence[tuple[str, Sequence[str]]]] = NOTICES,
                  naming: Mapping[str, str] = NAMING_PHRASES) -> DataFrame:
    """One row per input row: its id, ``n_words``, ``places`` (first word of every naming phrase, in order), the
    labels these phrases give (``named``), all ``labels`` with those of whole notices, and ``score``, the largest
    share of a notice's wording found (1 for a naming phrase, 0 without labels).

    A NULL text counts as empty. Repeated rows each get their row; an empty table gives none.
    """
    known = notices(wording)
    vocabulary = frozenset(w for n in known for w in n.words) | {w for p in naming for w in words_of(p.encode())}
    index = RareWordIndex(known, naming, *document_frequencies(docs, frozenset(vocabulary), text_col))
    id_type = docs.schema[id_col].dataType.simpleString()

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, places, names, labels, scores = [], [], [], [], []
            for raw in batch.column(1):
                words = words_of(raw.as_py())
                starts, named, found = index.scan(words)
                lengths.append(len(words))
                places.append(sorted(starts))
                names.append(sorted(named))
                labels.append(sorted(named | found.keys()))
                scores.append(1.0 if named else max(found.values(), default=0.0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(places, pa.list_(pa.int64())),
                 pa.array(names, pa.list_(pa.string())), pa.array(labels, pa.list_(pa.string())), pa.array(scores, pa.float64())],
                names=[id_col, "n_words", "places", "named", "labels", "score"],
            )

    return keyed_texts(docs, id_col, text_col).mapInArrow(
        scanned,
        f"`{id_col}` {id_type}, n_words long, places array<long>, named array<string>, labels array<string>, score double",
    )
