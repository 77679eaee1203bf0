"""Quality rules as a short-circuit cascade.

Each rule rejects a document on cheap text measures. A bounded sample shows
what each rule costs and how much it rejects; the rules then run in order of
rejections per second, and a document leaves at the first rule that rejects
it. The order never changes which documents are kept, only the time it takes.
"""

from __future__ import annotations

import operator
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.rows import batched, keyed_texts, tidied

SPACES = b" \t\n\v\f\r"
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that continue a character
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = bytes(range(ord("a"), ord("z") + 1))
REPEAT_WINDOW = 8


def without(raw: bytes, dropped: bytes) -> int:
    """Number of bytes that are not among ``dropped``."""
    return len(raw.translate(None, dropped))


class TextMeasures:
    """Measures of one text, each worked out when first asked for and then kept."""

    def __init__(self, raw: bytes | None):
        self.raw = raw or b""

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()  # bytes split at ASCII white space only

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return without(self.raw, SPACES + CONTINUATION)

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - without(self.raw, SYMBOLS)

    @cached_property
    def n_upper(self) -> int:
        return len(self.raw) - without(self.raw, UPPER)

    @cached_property
    def n_lower(self) -> int:
        return len(self.raw) - without(self.raw, LOWER)

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_stutters(self) -> int:
        """Words equal to the word before them."""
        return sum(map(operator.eq, self.words, self.words[1:]))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside any run of eight words that occurs twice or more in the text."""
        return repeated_words(np.fromiter(map(hash, self.words), np.int64, len(self.words)).view(np.uint64))


def repeated_words(hashes: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    n = len(hashes) - window + 1
    if n < 2:
        return 0
    runs = hashes[:n].copy()
    for k in range(1, window):
        runs *= np.uint64(0x9E3779B97F4A7C15)
        runs += hashes[k : k + n]
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(hashes) + 1, np.int64)
    starts = np.flatnonzero(np.isin(runs, twice))
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


@dataclass(frozen=True)
class Rule:
    """``rejects`` says whether a text with these measures goes."""

    name: str
    rejects: Callable[[TextMeasures], bool]


def too_short(m: TextMeasures) -> bool:
    return m.n_words < 20


def too_repetitive(m: TextMeasures) -> bool:
    return 100 * m.n_repeat_words > 30 * m.n_words


def symbol_heavy(m: TextMeasures) -> bool:
    """More than one markup or menu symbol for every three words."""
    return 3 * m.n_symbols > m.n_words


def shouting(m: TextMeasures) -> bool:
    """More than half of the unaccented letters are capitals."""
    return m.n_upper > m.n_lower


def stuttering(m: TextMeasures) -> bool:
    """More than a fifth of the words repeat the word before."""
    return 5 * m.n_stutters > m.n_words


def odd_word_length(m: TextMeasures) -> bool:
    """Mean word length outside 2 to 15 characters."""
    return not 2 * m.n_words <= m.word_chars <= 15 * m.n_words


def repeated_lines(m: TextMeasures) -> bool:
    """More than half of the lines repeat an earlier line."""
    return 2 * m.n_dup_lines > len(m.lines)


BASE_RULES = (Rule("too_short", too_short), Rule("too_repetitive", too_repetitive))
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("symbol_heavy", symbol_heavy),
    Rule("shouting", shouting),
    Rule("stuttering", stuttering),
    Rule("odd_word_length", odd_word_length),
    Rule("repeated_lines", repeated_lines),
)
SAMPLE_ROWS = 2000


def estimate_rules(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text_col: str = "text",
                   sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> dict[str, tuple[float, float]]:
    """Per rule: seconds a document and share of documents rejected, on about ``sample_rows`` random rows.

    Only these two figures per rule reach the driver. An empty table gives no figures.
    """
    rows = docs.count()
    fraction = min(1.0, sample_rows / max(rows, 1))
    schema = pa.schema([("rule", pa.string()), ("seconds", pa.float64()), ("rejected", pa.int64()), ("seen", pa.int64())])

    def timed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            out = []
            for rule in rules:
                began = time.perf_counter()
                rejected = sum(bool(rule.rejects(TextMeasures(t))) for t in texts)
                out.append((rule.name, time.perf_counter() - began, rejected, len(texts)))
            yield from batched(schema, out)

    figures = (
        docs.select(F.col(f"`{text_col}`").cast("binary").alias("raw"))
        .sample(fraction=fraction, seed=seed)
        .mapInArrow(timed, "rule string, seconds double, rejected long, seen long")
        .groupBy("rule")
        .agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"), F.sum("seen").alias("seen"))
    )
    return {r["rule"]: (r["seconds"] / r["seen"], r["rejected"] / r["seen"]) for r in figures.collect() if r["seen"]}


def order_rules(rules: Sequence[Rule], figures: dict[str, tuple[float, float]]) -> list[Rule]:
    """Rules by rejections per second, best first; rules without figures last, in their given order."""

    def worth(rule: Rule) -> float:
        seconds, share = figures.get(rule.name, (1.0, 0.0))
        return share / max(seconds, 1e-9)

    return sorted(rules, key=worth, reverse=True)


def apply_rules(docs: DataFrame, rules: Sequence[Rule], id_col: str = "doc_id", text_col: str = "text",
                measures: Sequence[str] = ()) -> DataFrame:
    """One row per input row: its id, ``kept``, ``rejected_by`` (first rule in the given order that rejects it,
    else NULL) and the named measures, which are worked out for every document.

    A NULL text counts as empty. Repeated rows each get their row; an empty table gives none.
    """
    id_type = docs.schema[id_col].dataType
    chosen = tuple(measures)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verdicts, values = [], []
            for raw in batch.column(1):
                m = TextMeasures(raw.as_py())
                verdicts.append(next((r.name for r in rules if r.rejects(m)), None))
                values.append([getattr(m, name) for name in chosen])
            columns = list(zip(*values)) if chosen and values else [[] for _ in chosen]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([v is None for v in verdicts], pa.bool_()), pa.array(verdicts, pa.string()),
                 *(pa.array(c, pa.int64()) for c in columns)],
                names=[id_col, "kept", "rejected_by", *chosen],
            )

    schema = f"`{id_col}` {id_type.simpleString()}, kept boolean, rejected_by string" + "".join(f", {m} long" for m in chosen)
    return keyed_texts(docs, id_col, text_col).mapInArrow(judged, schema)


def keep_good(docs: DataFrame, rules: Sequence[Rule], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns, in one pass without a shuffle."""
    place = docs.columns.index(text_col)

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for raw in batch.column(place).cast(pa.binary()):
                m = TextMeasures(raw.as_py())
                good.append(not any(r.rejects(m) for r in rules))
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(tidied(passed), docs.schema)
