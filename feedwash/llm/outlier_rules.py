"""Quality rules: base rules on text statistics, then robust multivariate outliers.

Texts that pass the base rules are compared within their language and source, or, where
those have too few texts for an estimate, within their language or the whole table. Their
statistics, transformed to be roughly symmetric, form a vector. For each group the
minimum-covariance-determinant estimate finds the centre and scatter of the most
concentrated share of the texts: starting from medians, each concentration step takes
the texts nearest to the current centre and estimates centre and scatter from them,
which never raises the determinant. Texts with equal statistics count once in the estimate,
so that many copies of one text do not make all others look unusual. A text whose Mahalanobis distance from its group's
estimate is beyond the cut-off is rejected.

Everything is built-in Spark expressions. One source may hold most rows: each group is
split into parts by a hash, its estimate (one row) is copied to every part, and the group
as a whole is only ever seen through partial aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwash.session import ensure_checkpoint_dir

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
GROUP = ("lang_key", "source_key")
ANY = "*"  # in place of a key: the group spans all its values; other keys are empty or begin with "="

#: The transformed statistics, and for each the spread below which differences carry no meaning.
FEATURES: dict[str, tuple[Callable[[], Column], float]] = {
    "length": (lambda: F.log("n_words"), 1.0),
    "word_length": (lambda: F.log(F.col("word_chars") / F.col("n_words")), 0.05),
    "symbols": (lambda: F.sqrt(F.col("n_symbols") / F.col("word_chars")), 0.05),
    "repeated_words": (lambda: F.sqrt(F.col("n_repeat_words") / F.col("n_words")), 0.2),
    "repeated_lines": (lambda: F.log1p("n_dup_lines"), 1.0),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def text_words(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def repeated_word_count(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice."""

    def of_sorted(windows: Column) -> Column:
        same = lambda i, j: windows[i]["hash"] == windows[j]["hash"]
        last = F.size(windows) - 1
        repeated = F.filter(F.sequence(F.lit(0), last), lambda i: ((i > 0) & same(F.greatest(i - 1, F.lit(0)), i)) | ((i < last) & same(F.least(i + 1, last), i)))
        starts = F.sort_array(F.transform(repeated, lambda i: windows[i]["at"]))
        covered = F.aggregate(
            starts,
            F.struct(F.lit(-3).alias("at"), F.lit(0).alias("words")),
            lambda seen, at: F.struct(at.alias("at"), (seen["words"] + F.least(F.lit(3), at - seen["at"])).alias("words")),
        )
        return covered["words"]

    def of_hashes(hashes: Column) -> Column:
        windows = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_let(F.sort_array(windows), of_sorted))

    def of_words(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]))
        return F.when(F.size(w) < 4, F.lit(0)).otherwise(_let(hashes, of_hashes))

    return _let(words, of_words)


def text_counts(text: Column) -> Column:
    """Struct of the base statistics of a whole text; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    solid = F.length(F.translate(text, SPACE, ""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0)

    def counted(words: Column) -> Column:
        values = (
            F.size(words),
            solid,
            F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            repeated_word_count(words),
        )
        return F.struct(*(v.cast("long").alias(n) for n, v in zip(COUNTS, values, strict=True)))

    return _let(text_words(text), counted)


def _chi_square_point(dimensions: int, normal_point: float) -> float:
    """The chi-square value at the level of a standard normal value (Wilson-Hilferty)."""
    spread = 2 / (9 * dimensions)
    return dimensions * (1 - spread + normal_point * spread**0.5) ** 3


def _part_count(df: DataFrame) -> int:
    """Parts per group: as many as the session's shuffles have partitions, which grows with the cluster."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _part(df: DataFrame, *cols: str) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(_part_count(df))).cast("int")


def _beside(rows: DataFrame, group_values: DataFrame, how: str) -> DataFrame:
    """``rows`` joined with their group's values, part by part, so that no task holds a whole group."""
    copies = group_values.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_part_count(rows) - 1))))
    return rows.join(copies, [*GROUP, "part"], how)


def _scatter_factor(moments: DataFrame, names: list[str]) -> DataFrame:
    """Per group: centre ``m_i`` and lower triangular factor ``l_i_j`` of the scatter with its floor added."""
    out = moments
    for j, name in enumerate(names):
        for i in range(j, len(names)):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            if i == j:
                out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(FEATURES[name][1] ** 2 / 100))))
            else:
                out = out.withColumn(f"l_{i}_{j}", rest / F.col(f"l_{j}_{j}"))
    n = range(len(names))
    return out.select(*GROUP, *(f"m_{i}" for i in n), *(f"l_{i}_{j}" for i in n for j in range(i + 1)))


def _with_wider_groups(vectors: DataFrame) -> DataFrame:
    """``vectors`` in the group of their language and source, again in that of their language, and in that of the whole table."""
    keys = [(F.col("lang_key"), F.col("source_key")), (F.col("lang_key"), F.lit(ANY)), (F.lit(ANY), F.lit(ANY))]
    groups = F.array(*(F.struct(*(k.alias(n) for k, n in zip(x, GROUP, strict=True))) for x in keys))
    others = [c for c in vectors.columns if c not in GROUP]
    return vectors.select(F.explode(groups).alias("group"), *others).select("group.*", *others)


def _narrowest(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with the estimate of their language and source, or else of their language, or else of the whole table."""
    values = [c for c in estimates.columns if c not in GROUP]
    packed = estimates.select(*GROUP, F.struct(*values).alias("estimate"))
    of_language = packed.where(F.col("source_key") == ANY).select("lang_key", F.col("estimate").alias("of_language"))
    of_table = packed.where(F.col("lang_key") == ANY).select(F.col("estimate").alias("of_table"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(_part_count(rows) - 1)))
    out = _beside(rows, packed, "left").join(of_language.withColumn("part", parts), ["lang_key", "part"], "left")
    out = out.join(F.broadcast(of_table), F.lit(True), "left").withColumn("estimate", F.coalesce("estimate", "of_language", "of_table"))
    return out.select(*rows.columns, "estimate.*")


def _distances(vectors: DataFrame, estimates: DataFrame, names: list[str]) -> DataFrame:
    """``vectors`` with their squared Mahalanobis distance ``d2``; NULL for groups without an estimate."""
    return _measured(_beside(vectors, estimates, "left"), names).select(*vectors.columns, "d2")


def _measured(out: DataFrame, names: list[str]) -> DataFrame:
    """Rows that have an estimate's values beside them, with their squared distance ``d2`` from it."""
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"z_{k}")
        out = out.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    return out.withColumn("d2", sum(F.col(f"z_{i}") ** 2 for i in range(len(names))))


def _moments(vectors: DataFrame, names: list[str]) -> DataFrame:
    """Per group: means and covariances; the floors keep the scatter of constant statistics invertible."""
    n = range(len(names))
    covariances = [
        (F.covar_pop(names[i], names[j]) + (FEATURES[names[i]][1] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}") for i in n for j in range(i + 1)
    ]
    return vectors.groupBy(*GROUP).agg(*(F.avg(names[i]).alias(f"m_{i}") for i in n), *covariances)


def covariance_estimates(vectors: DataFrame, names: list[str], share: float, steps: int, min_rows: int) -> DataFrame:
    """The minimum-covariance-determinant estimate of every group with at least ``min_rows`` vectors."""
    n = range(len(names))
    medians = vectors.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("rows"), *(F.percentile_approx(x, [0.25, 0.5, 0.75]).alias(f"q_{i}") for i, x in enumerate(names))
    )
    start = medians.where(F.col("rows") >= min_rows)
    spread = lambda i: ((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349) ** 2 + FEATURES[names[i]][1] ** 2
    diagonal = [(spread(i) if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i in n for j in range(i + 1)]
    estimates = _scatter_factor(start.select(*GROUP, *(F.col(f"q_{i}")[1].alias(f"m_{i}") for i in n), *diagonal), names).checkpoint()
    for _ in range(steps):
        measured = _distances(vectors, estimates, names).where("d2 is not null")
        nearest = measured.groupBy(*GROUP).agg(F.percentile_approx("d2", share).alias("within"))
        core = _beside(measured, nearest, "inner").where("d2 <= within")
        estimates = _scatter_factor(_moments(core, names), names).checkpoint()
    return estimates


def judge_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    share: float = 0.75, steps: int = 5, cutoff: float = 8.0, min_rows: int = 50,
) -> DataFrame:
    """Per row of ``docs``: its id, the base statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words or with more than half of their
    words in repeated three-word windows. ``cutoff`` is a standard normal value: texts at
    the same level of the chi-square distribution of squared distances are rejected, after
    distances were scaled to the expected median in each group. A text is judged by the
    narrowest group with at least ``min_rows`` different vectors of statistics: its language and source,
    its language, or the whole table.

    Defined results: NULL and empty texts have no words and fail the base rules; NULL
    languages and sources are groups of their own; if the whole table has fewer than
    ``min_rows`` different vectors, its texts have no distance and only the base rules apply;
    repeated rows are judged alike; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = list(FEATURES)
    counted = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.concat(F.lit("="), lang_col), F.lit("")).alias("lang_key"),
        F.coalesce(F.concat(F.lit("="), source_col), F.lit("")).alias("source_key"), text_counts(F.col(text_col)).alias("counts"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = counted.select("id", *GROUP, "counts.*").withColumns({"base_failed": failed, "part": _part(docs, "id", *COUNTS)}).checkpoint()
    different = _with_wider_groups(rows.where("not base_failed").select(*GROUP, *COUNTS)).distinct().withColumn("part", _part(docs, *COUNTS))
    vectors = different.select(*GROUP, "part", *(make().alias(n) for n, (make, _) in FEATURES.items())).checkpoint()
    estimates = covariance_estimates(vectors, names, share, steps, min_rows)

    scale = _distances(vectors, estimates, names).groupBy(*GROUP).agg(F.percentile_approx("d2", 0.5).alias("median"))
    passed = rows.withColumns({n: F.when(~F.col("base_failed"), make()) for n, (make, _) in FEATURES.items()})
    measured = _measured(_narrowest(passed, estimates.join(scale.where("median > 0"), [*GROUP])), names)
    scaled = F.col("d2") / F.col("median") * _chi_square_point(len(names), 0.0)
    far = F.coalesce(scaled > _chi_square_point(len(names), cutoff), F.lit(False))
    return measured.select(
        F.col("id").alias(id_col), *COUNTS, "base_failed", F.sqrt(scaled).alias("distance"), (~F.col("base_failed") & ~far).alias("kept")
    )
