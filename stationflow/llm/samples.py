"""Bounded training samples, the same rows at every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CELLS = 1 << 30


def hashed_sample(rows: DataFrame, size: int, by: str | None = None) -> DataFrame:
    """About ``size`` rows of ``rows`` (of each value of ``by``), chosen by a hash of ``id``.

    All rows when there are no more than ``size``. Only the counts pass
    through the driver.
    """
    place = F.pmod(F.xxhash64(F.lit(11), "id"), F.lit(_CELLS))
    if by is None:
        total = rows.count()
        return rows if total <= size else rows.filter(place < int(_CELLS * size / total))
    share = rows.groupBy(by).agg((F.lit(float(_CELLS) * size) / F.count("*")).alias("share"))
    return rows.join(F.broadcast(share), by).filter(place < F.col("share")).drop("share")


def labelled_texts(docs: DataFrame, labels: DataFrame, size: int) -> tuple[list[str], list[int]]:
    """Texts and labels of about ``size`` rows.

    ``docs``: ``id, text``; ``labels``: ``id, label``. Null labels are left
    out; a null text is an empty one.
    """
    chosen = hashed_sample(labels.filter("label is not null and id is not null"), size)
    rows = docs.join(F.broadcast(chosen), "id").orderBy("id").select("text", "label").toArrow()
    return [t or "" for t in rows["text"].to_pylist()], rows["label"].to_pylist()
