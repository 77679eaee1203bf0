"""Secrets in documents: candidate strings, and a random forest that removes false finds.

Candidates are long strings of key characters and values assigned to names such
as ``token``. The forest judges each by its length, its runs of character
classes, how much of it dictionary words cover, the path of its document and
the words next to it. It is trained on labelled findings. Everything runs on
DataFrame functions and Spark's own classifier.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG_STRING = r"(?<![A-Za-z0-9+/_=\-])(?=[A-Za-z+/_=\-]*+[0-9])[A-Za-z0-9+/_=\-]{20,}"
ASSIGNED = (
    r"""(?i)(?:passwd|password|pwd|secret|token|api[_\-]?key|access[_\-]?key|credential)s?["']?\s{0,3}[=:]\s{0,3}["']?"""
    r"""([^\s"'<>,;]{8,})"""
)
BEFORE, AFTER = 40, 20
TRAINING_ROWS = 20_000

#: Words that stand in names, placeholders and prose but hardly ever in keys.
DICTIONARY = (
    "about account address admin after again api application array base before build button cache change chapter check class "
    "client code column comment commit config content count create data date default delete demo description document "
    "download edit email error event example false field file first format from function group hash header here home host "
    "html http https image index info input insert item json key label last length level line link list local login main "
    "message method model module name number object option order output page parameter password path place placeholder "
    "print public query random read release request response result return sample script search secret section select "
    "server service session setting source start status string style system table test text that this time title token "
    "true type update upload user value version view web width with word work write your"
).split()
WORDS = "|".join(sorted(DICTIONARY, key=lambda w: (-len(w), w)))
SECRET_NAMES = r"(?i)(?:api|access|auth|bearer|credential|key|passw|pwd|secret|token)"
HARMLESS_NAMES = r"(?i)(?:checksum|commit|digest|etag|hash|md5|revision|sha|uuid|version)"
TEST_PATH = r"(?i)(?:^|[/_.\-])(?:docs?|examples?|fixtures?|mocks?|samples?|specs?|tests?)(?:$|[/_.\-])"


def features() -> dict[str, Column]:
    """The forest's inputs by name."""
    return {
        "f_length": F.length("finding"),
        "f_runs": F.regexp_count("finding", F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) / F.length("finding"),
        "f_digits": F.regexp_count("finding", F.lit("[0-9]")) / F.length("finding"),
        "f_letters_apart": F.regexp_count("finding", F.lit("(?i)[bcdfghjklmnpqrstvwxz]{4,}")),
        "f_dictionary": 1 - F.length(F.regexp_replace("finding", f"(?i){WORDS}", "")) / F.length("finding"),
        "f_test_path": F.coalesce(F.col("path").rlike(TEST_PATH), F.lit(False)).cast("double"),
        "f_path_depth": F.coalesce(F.regexp_count("path", F.lit("/")), F.lit(0)),
        "f_secret_name": F.regexp_count("before", F.lit(SECRET_NAMES)),
        "f_harmless_name": F.regexp_count("before", F.lit(HARMLESS_NAMES)),
        "f_assigned": F.col("before").rlike(r"""[=:]\s*["']?$""").cast("double"),
        "f_quoted": (F.col("before").rlike(r"""["']$""") & F.col("after").rlike(r"""^["']""")).cast("double"),
    }


def with_features(findings: DataFrame) -> DataFrame:
    """Adds the forest's inputs to ``finding``, ``before``, ``after`` and ``path``; a missing value counts as 0."""
    return findings.withColumns({name: F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in features().items()})


def train_filter(labelled: DataFrame, rows: int = TRAINING_ROWS, trees: int = 40, depth: int = 8, seed: int = 11) -> PipelineModel:
    """A forest from findings with ``label`` 1 (secret) or 0. At most ``rows`` of them, chosen by hash, are used."""
    share = min(1.0, rows / max(labelled.count(), 1))
    chosen = with_features(labelled).filter(
        F.pmod(F.xxhash64("finding", "before", "after"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1
    )
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.8
    )
    return Pipeline(stages=[VectorAssembler(inputCols=list(features()), outputCol="features"), forest]).fit(chosen)


def places(finding: str, text: str) -> Column:
    """Characters before each place of the string in column ``finding`` in column ``text``, leaving out those within a
    longer word."""
    quoted = f"concat('\\\\Q', replace({finding}, '\\\\E', '\\\\E\\\\\\\\E\\\\Q'), '\\\\E')"
    here = f"concat('(?<![A-Za-z0-9])(?=', {quoted}, '(?![A-Za-z0-9]))')"
    parts = f"split(concat(' ', {text}), {here})"  # every part but the first starts with the string
    return F.expr(
        f"aggregate(transform({parts}, p -> length(p)), array(-1), (ends, n) -> array_append(ends, element_at(ends, -1) + n), "
        "ends -> slice(ends, 2, size(ends) - 2))"
    )


def long_strings(texts: DataFrame) -> DataFrame:
    """One row per long string of key characters: ``id``, ``path``, ``finding``, ``start``, ``before`` and ``after``.

    Each text is searched once for the strings and once for the gaps between them. Places and neighbouring text follow
    from those, so the time does not depend on how many strings a text holds.
    """
    cut = texts.select(
        "id", "path", F.regexp_extract_all("text", F.lit(LONG_STRING), F.lit(0)).alias("keys"), F.split("text", LONG_STRING, -1).alias("gaps")
    ).filter(F.size("keys") > 0)
    sizes = F.zip_with(F.slice("gaps", F.lit(1), F.size("keys")), "keys", lambda gap, key: F.struct(F.length(gap).alias("gap"), F.length(key).alias("key")))
    starts = F.aggregate(
        sizes, F.struct(F.array().cast("array<bigint>").alias("starts"), F.lit(0).cast("bigint").alias("end")),
        lambda so_far, size: F.struct(
            F.array_append(so_far["starts"], so_far["end"] + size["gap"]).alias("starts"), (so_far["end"] + size["gap"] + size["key"]).alias("end")
        ),
        lambda done: done["starts"],
    )
    later = lambda column: F.slice(column, F.lit(2), F.size(column))
    earlier = lambda column, by: F.concat(F.array(*[F.lit("")] * by), column)
    # Two strings are at least as long as BEFORE, one as long as AFTER.
    around = F.arrays_zip(
        F.col("keys").alias("finding"), starts.alias("start"), earlier("keys", 2).alias("k2"), earlier("gaps", 1).alias("g1"),
        earlier("keys", 1).alias("k1"), F.col("gaps").alias("g"), later("gaps").alias("next_gap"), later("keys").alias("next_key"),
    )
    return cut.select("id", "path", F.inline(around)).filter("finding is not null").select(
        "id", "path", "finding", "start", F.right(F.concat("k2", "g1", "k1", "g"), F.lit(BEFORE)).alias("before"),
        F.left(F.concat_ws("", "next_gap", "next_key"), F.lit(AFTER)).alias("after"),
    )


def candidates(docs: DataFrame, id_col: str, text_col: str, path: Column) -> DataFrame:
    """One row per place of a candidate in a document: ``id``, ``path``, ``finding``, ``start`` (characters before it)
    and the text right ``before`` and ``after`` it."""
    read = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), path.cast("string").alias("path"))
    assigned = F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(1))
    others = F.filter(F.array_distinct(assigned), lambda value: ~value.rlike(f"^{LONG_STRING}$"))
    found = read.withColumn("findings", others).filter(F.size("findings") > 0)
    return long_strings(read).unionAll(
        found.withColumn("finding", F.explode("findings")).withColumn("start", F.explode(places("finding", "text").cast("array<bigint>")))
        .select(
            "id", "path", "finding", "start",
            F.expr(f"substring(text, greatest(start - {BEFORE}, 0) + 1, least(start, {BEFORE}))").alias("before"),
            F.expr(f"substring(text, start + length(finding) + 1, {AFTER})").alias("after"),
        )
    )


def scan_secrets(docs: DataFrame, model: PipelineModel, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str | None = None, threshold: float = 0.5) -> DataFrame:
    """One row per place of a candidate in a document: its id, ``start`` and ``length`` in characters, a SHA-256 ``fingerprint`` in
    place of the secret itself, its ``probability`` and whether it is taken for a ``secret``.

    NULL and empty texts have no candidates. A string that repeats within a text is reported and judged at each
    place. Rows that repeat are reported each time; an empty table gives no rows.
    """
    path = F.col(f"`{path_col}`") if path_col else F.lit(None)
    judged = model.transform(with_features(candidates(docs, id_col, text_col, path)))
    probability = vector_to_array("probability")[1]
    return judged.select(
        F.col("id").alias(id_col), "start", F.length("finding").cast("long").alias("length"),
        F.sha2("finding", 256).alias("fingerprint"), probability.alias("probability"), (probability >= threshold).alias("secret"),
    )
