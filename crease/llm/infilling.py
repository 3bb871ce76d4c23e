"""Rearrange texts for learning to fill in the middle: prefix, suffix and middle behind marks.

Cuts are drawn in code points but made in bytes.  Most characters take one byte,
so only the others are indexed: their places and how many bytes they have more.
A search in this sparse list turns any code-point cut into a byte cut; the
stretches between are plain arithmetic.  All texts of a batch share one list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import segments

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
SEED = 1


class WideCharacters:
    """The characters of a buffer of UTF-8 that take more than one byte.

    ``at`` holds how many characters come before each, ``more`` the bytes
    beyond one for each character that the wide ones before it take together.
    """

    def __init__(self, data: np.ndarray):
        lead = np.flatnonzero(data >= 0xC0)
        self.more = np.r_[0, np.cumsum(1 + (data[lead] >= 0xE0).astype(np.int64) + (data[lead] >= 0xF0))]
        self.at = lead - self.more[:-1]

    def to_bytes(self, characters: np.ndarray) -> np.ndarray:
        """Byte position of each character position."""
        return characters + self.more[np.searchsorted(self.at, characters)]

    def to_characters(self, positions: np.ndarray) -> np.ndarray:
        """Character position of each byte position that begins a character."""
        return positions - self.more[np.searchsorted(self.at + self.more[:-1], positions)]


def draws(key: Column, seed: int = SEED) -> list[Column]:
    """Four unsigned 32-bit numbers from the SHA-256 of 'seed:key'; a NULL key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def rearrange(docs: DataFrame, seed: int = SEED, plain_percent: int = PLAIN_PERCENT,
              suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of each row of ``docs`` (doc_id, text).

    ``n`` is the text's number of code points.  ``form`` is psm (prefix, suffix,
    middle), spm (suffix first) or plain: the text as it is.  NULL and empty texts,
    texts that hold a mark already and ``plain_percent`` of the others stay plain,
    without cuts.  Equal rows give equal results, and further columns are not read.
    """
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def cut(batches):
        for rows, data, offsets in segments.slices(batches):
            wide = WideCharacters(data)
            start = wide.to_characters(offsets)
            n = np.diff(start)
            h = [rows.column(f"h{i}").to_numpy() for i in range(1, 5)]
            one, two = h[0] % (n + 1), h[1] % (n + 1)
            low, high = np.minimum(one, two), np.maximum(one, two)
            first, last = wide.to_bytes(start[:-1] + low), wide.to_bytes(start[:-1] + high)
            buffer, forms, outputs = data.tobytes(), [], []
            for i, (a, b, c, d) in enumerate(zip(offsets[:-1], first, last, offsets[1:])):
                text = buffer[a:d]
                if a == d or h[2][i] % 100 >= 100 - plain_percent or any(m in text for m in marks):
                    forms.append("plain")
                    outputs.append(text)
                    continue
                prefix, middle, suffix = buffer[a:b], buffer[b:c], buffer[c:d]
                forms.append("spm" if h[3][i] % 100 < suffix_first_percent else "psm")
                outputs.append(b"".join((marks[1], suffix, marks[0], prefix, marks[2], middle) if forms[-1] == "spm" else
                                        (marks[0], prefix, marks[1], suffix, marks[2], middle)))
            plain = np.array([form == "plain" for form in forms])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(n), pa.array(forms), pa.array(low, mask=plain),
                 pa.array(high - low, mask=plain), pa.array(outputs, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    numbers = [h.alias(f"h{i}") for i, h in enumerate(draws(F.col("doc_id"), seed), 1)]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *numbers).mapInArrow(
        cut, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(output: str = "output", form: str = "form") -> Column:
    """The text that ``rearrange`` was given, from its output and form."""
    part = F.split(F.col(output), f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.col(output)))


def rearrange_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's rearranged and restored text."""
    return rearrange(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(), 256).alias("restored_sha256"))
