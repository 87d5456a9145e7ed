"""Fill-in-the-middle examples: texts cut at unit borders and put together again in another order.

A model that reads prefix and suffix before the middle learns to fill gaps. One full match
of ``(unit)*`` finds all borders of a text: the regex library keeps every repetition of a
group, so the ends of the captures are the borders, and their number is that of the units.
"""

from __future__ import annotations

import hashlib

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.files import read_table

#: A line with its line end; the last one may have none.
LINE = r"[^\n]*\n|[^\n]+"
#: Marks before prefix, suffix and middle. Their first character must not occur in them again.
MARKS = ("<P>", "<S>", "<M>")
SEED = 7


def draws(seed: int, doc_id: str) -> tuple[int, int, int, int]:
    """Four 32-bit numbers that depend on the seed and the document's id only."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[k:k + 4]) for k in range(0, 16, 4))


def fill_in_middle(docs: DataFrame, unit: str = LINE, percent: int = 100, suffix_first_percent: int = 50,
                   seed: int = SEED, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Every row's doc_id, n, form, prefix_chars, middle_chars and output.

    ``n`` units of the pattern ``unit``, which must match any text when repeated, make up the
    text. ``form`` is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain, an
    unchanged text. Of all documents ``percent`` are cut, and of these ``suffix_first_percent``
    become spm. Texts that are empty, NULL or contain a mark stay plain, without prefix_chars and
    middle_chars. The cuts depend on seed and doc_id only, so repeated rows are cut alike, and
    rows without doc_id as if theirs were empty. Other columns are ignored.
    """
    units, (prefix, suffix, middle) = f"({unit})*", marks

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def arranged(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        borders_of, rows = regex.compile(units), []
        for doc_id, text in zip(ids, texts):
            ends = borders_of.fullmatch(text).ends(1)
            first, second, cut, order = draws(seed, doc_id)
            if not text or cut % 100 >= percent or any(mark in text for mark in marks):
                rows.append((len(ends), "plain", None, None, text))
                continue
            borders = [0, *ends]
            start, end = sorted((borders[first % len(borders)], borders[second % len(borders)]))
            if order % 100 < suffix_first_percent:
                form, output = "spm", f"{suffix}{text[end:]}{prefix}{text[:start]}{middle}{text[start:end]}"
            else:
                form, output = "psm", f"{prefix}{text[:start]}{suffix}{text[end:]}{middle}{text[start:end]}"
            rows.append((len(ends), form, start, end - start, output))
        return pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", arranged(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), text).alias("made"))
            .select("doc_id", "made.*"))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output of ``fill_in_middle`` was made of."""
    prefix, suffix, middle = marks

    def between(mark: str, following: str) -> Column:
        return F.substring_index(F.substring_index(output, following, 1), mark, -1)

    last = F.substring_index(output, middle, -1)
    return (F.when(form == "psm", F.concat(between(prefix, suffix), last, between(suffix, middle)))
            .when(form == "spm", F.concat(between(prefix, middle), last, between(suffix, prefix))).otherwise(output))


def document_fill_in_middle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents cut at line borders, as digests of the outputs and of the texts restored from them."""
    made = fill_in_middle(read_table(spark, sf_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
