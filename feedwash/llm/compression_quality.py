"""Text quality by compression.

Two zstandard dictionaries are built from pieces of good and of bad labelled texts. A
text is cut into blocks, each compressed with either dictionary; the dictionary that
knows the text's kind makes it smaller. The difference of the two total sizes, divided
by the larger one, is the text's measure. A rising curve fitted on further labelled
texts turns it into the chance that the text is good.

Defined results: NULL and empty texts have measure 0 and the score that the curve gives
there; texts are compressed whole; repeated rows get equal scores; an empty table gives
no rows. Without both good and bad labelled texts every score is the share of good ones,
or 0.5 without any.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 512
DICTIONARY_BYTES = 112_640
LEVEL = 3


def size_difference(text: str | None, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    """Above 0 if the dictionary of good texts compresses the text better, below 0 if that of bad ones does."""
    data = (text or "").encode()
    with_good = with_bad = 0
    for i in range(0, len(data), BLOCK_BYTES):
        block = data[i : i + BLOCK_BYTES]
        with_good += len(good.compress(block))
        with_bad += len(bad.compress(block))
    return (with_bad - with_good) / max(with_good, with_bad, 1)


def rising_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression by pooling neighbours that fall: points (x, chance) to interpolate between."""
    order = np.argsort(x, kind="stable")
    pools: list[list[float]] = []
    for a, b, n in zip(x[order], y[order], weight[order], strict=True):
        pools.append([a, b, n])
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            a2, b2, n2 = pools.pop()
            a1, b1, n1 = pools[-1]
            pools[-1] = [(a1 * n1 + a2 * n2) / (n1 + n2), (b1 * n1 + b2 * n2) / (n1 + n2), n1 + n2]
    return np.array([p[0] for p in pools]), np.array([p[1] for p in pools])


@dataclass(frozen=True)
class CompressionModel:
    """Both dictionaries and the curve from size difference to score."""

    good: bytes
    bad: bytes
    differences: tuple[float, ...]
    chances: tuple[float, ...]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for raw in (self.good, self.bad):
            words = zstandard.ZstdCompressionDict(raw)
            words.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(dict_data=words, write_checksum=False, write_content_size=False, write_dict_id=False))
        return made

    def score(self, text: Column) -> Column:
        """The chance that a text is good, as an expression that keeps the rows' other columns."""
        model = self

        @F.arrow_udf("double")
        def chance(texts: pa.Array) -> pa.Array:
            if not model.good:
                return pa.array([model.chances[0]] * len(texts), pa.float64())
            good, bad = model.compressors()
            measured = [size_difference(x.as_py(), good, bad) for x in texts]
            return pa.array(np.interp(measured, model.differences, model.chances), pa.float64())

        return chance(text)


def learn_compression_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    max_per_class: int = 2500, pieces: int = 6,
) -> CompressionModel:
    """Learn from at most ``max_per_class`` labelled texts of each class, those with the smallest hash of their id.

    ``labels`` holds only rows that may be learnt from. Half of the texts give
    ``pieces`` evenly spread blocks each to the dictionaries, the other half fit the curve.
    """
    known = labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("is_good")).dropna().distinct()
    good_ids, bad_ids = (
        known.where(F.col("is_good") == good).orderBy(F.xxhash64("id"), "id").limit(max_per_class) for good in (True, False)
    )
    # At most 2 * max_per_class ids: small enough for every executor.
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    picked = texts.join(F.broadcast(good_ids.unionAll(bad_ids)), "id").withColumn("teaches", F.xxhash64("id") % 2 == 0)

    @F.arrow_udf("array<binary>")
    def spread_blocks(texts: pa.Array) -> pa.Array:
        out = []
        for data in (x.as_py().encode() for x in texts):
            starts = np.unique(np.linspace(0, max(0, len(data) - BLOCK_BYTES), pieces).astype(int))
            out.append([data[i : i + BLOCK_BYTES] for i in starts if data])
        return pa.array(out, pa.list_(pa.binary()))

    taught = picked.where("teaches").orderBy("id").select("is_good", spread_blocks("text").alias("blocks")).toArrow().to_pylist()
    blocks = {kind: [b for row in taught if row["is_good"] == kind for b in row["blocks"]] for kind in (True, False)}
    shares = known.agg(F.avg(F.col("is_good").cast("double"))).first()[0]
    if min(map(len, blocks.values())) < 8:
        return CompressionModel(b"", b"", (0.0,), (0.5 if shares is None else shares,))
    dictionaries = [_dictionary(blocks[kind]) for kind in (True, False)]
    model = CompressionModel(*dictionaries, (0.0,), (0.5,))

    @F.arrow_udf("double")
    def difference(texts: pa.Array) -> pa.Array:
        good, bad = model.compressors()
        return pa.array([size_difference(x.as_py(), good, bad) for x in texts], pa.float64())

    tested = picked.where("not teaches").select("is_good", difference("text").alias("difference")).toArrow()
    is_good, x = tested["is_good"].to_numpy().astype(float), tested["difference"].to_numpy()
    if len(x) == 0:
        return CompressionModel(b"", b"", (0.0,), (shares,))
    # The sample holds as many bad texts as good ones; weights restore their shares among the labels.
    drawn = np.clip(is_good.mean(), 1e-6, 1 - 1e-6)
    curve = rising_curve(x, is_good, np.where(is_good == 1, shares / drawn, (1 - shares) / (1 - drawn)))
    return CompressionModel(*dictionaries, *(tuple(map(float, c)) for c in curve))


def _dictionary(blocks: list[bytes]) -> bytes:
    """A trained dictionary, or the plain text of the blocks where there is too little to train on."""
    size = min(DICTIONARY_BYTES, max(1024, sum(map(len, blocks)) // 8))
    try:
        return zstandard.train_dictionary(size, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-size:]


def score_quality(docs: DataFrame, model: CompressionModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """Per row of ``docs``: its id, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on)."""
    scored = docs.select(F.col(id_col), model.score(F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
