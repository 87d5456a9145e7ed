"""Token ids as flat binary files for training loaders, with the documents' offsets beside them.

Each part of a data set is a pair of little-endian files that can be memory-mapped:
``.ids`` holds unsigned integers one after the other, 16 or 32 bits wide as the
vocabulary needs, and ``.offsets`` the 64-bit place of each document's first id in
that part, and the part's end. Parts and documents are in ascending order of doc_id.
A part's base, the number of ids in all parts before it, comes from prefix sums.

Tasks write under names of their own, and the table of documents that Spark commits
says which files count. A repeated task therefore leaves no document twice.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.tables import written
from tidemark.session import fresh_path
from tidemark.sources.files import read_table

END_ID = 2
#: Texts whose new words are encoded together.
TEXTS = 500
#: Python's split() takes these for white space, tokenizers don't.
NOT_SPACE = re.compile("[\x1c-\x1f]")


#: The parts that ``word_bpe_49k.json`` encodes on their own, for lower-case words of Latin-1 characters.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼½¾]|[^\sa-zªµºß-öø-ÿ0-9²³¹¼½¾]+"


class WordEncoder(dict):
    """Ids of white-space-separated words, or of their parts, as bytes; emptied when full.

    For tokenizers whose normaliser and pre-tokenizer never look across white space. ``parts``
    is a pattern of the parts that the tokenizer cuts lower-case Latin-1 text into. It needs a
    vocabulary with an ending for the last piece of a part: new parts are then encoded in one
    text and told apart by that ending, which takes a fraction of the time.
    """

    MAX_WORDS = 400_000

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype, parts: str | None = None):
        self.tokenizer, self.dtype, self.parts = tokenizer, dtype, parts and re.compile(parts)
        self.added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        if parts:
            ending = json.loads(tokenizer.to_str())["model"]["end_of_word_suffix"]
            self.last = np.zeros(tokenizer.get_vocab_size(), bool)
            self.last[[k for piece, k in tokenizer.get_vocab().items() if piece.endswith(ending)]] = True

    def cut(self, text: str) -> tuple[list[str], bool]:
        """The units of a text that are encoded on their own, and whether they are parts."""
        latin = self.parts and len(text.encode("latin-1", "ignore")) == len(text)
        if latin and not any(x in text for x in self.added):
            return self.parts.findall(text.lower()), True
        return [text] if NOT_SPACE.search(text) else text.split(), False

    def learn_parts(self, parts: list[str]) -> None:
        ids = np.array(self.tokenizer.encode(" ".join(parts), add_special_tokens=False).ids, self.dtype)
        ends = ((np.flatnonzero(self.last[ids]) + 1) * self.dtype.itemsize).tolist()
        if len(ends) != len(parts):
            raise ValueError("the tokenizer cuts words into other parts than the given pattern")
        data = ids.tobytes()
        self.update(zip(parts, (data[start:end] for start, end in zip([0, *ends], ends))))

    def learn_words(self, words: list[str]) -> None:
        for word, coded in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self[word] = np.array(coded.ids, self.dtype).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self) >= self.MAX_WORDS:
            self.clear()
        units = [self.cut(text) for text in texts]
        for learn, wanted in ((self.learn_parts, True), (self.learn_words, False)):
            if new := {unit for found, parts in units if parts is wanted for unit in found} - self.keys():
                learn(list(new))
        return [b"".join(map(self.__getitem__, found)) for found, _ in units]


@lru_cache(1)
def encoder_of(file: str, dtype: str, parts: str | None) -> WordEncoder:
    """One encoder per Python worker: Spark runs many tasks in it, and each finds the words of those before it."""
    return WordEncoder(Tokenizer.from_file(file), np.dtype(dtype), parts)


def store_of(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file, and its path there."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def open_numbers(uri: str, dtype: str) -> np.ndarray:
    """The numbers of one file: memory-mapped where it is mounted, else read from its store."""
    store, path = store_of(uri)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.empty(0, dtype)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID,
                      word_parts: str | None = None) -> DataFrame:
    """Encodes every row into files under ``folder`` and returns the table of documents.

    That table has doc_id, part, file (without its ending), place (in the part), n_ids
    and dtype. Each document ends with ``end_id``; NULL and empty texts have only that.
    Rows without doc_id come first, repeated rows are written each. Other columns are ignored.
    ``word_parts`` makes encoding faster, see ``WordEncoder``.
    """
    dtype = "<u2" if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else "<u4"
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        part = TaskContext.get().partitionId()
        file, offsets, encoder = f"{folder}/{part:06d}-{uuid.uuid4().hex}", [0], None
        store, path = store_of(file)
        end = np.array([end_id], dtype).tobytes()
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                if encoder is None:
                    encoder = encoder_of(SparkFiles.get(name), dtype, word_parts)
                    store.create_dir(os.path.dirname(path), recursive=True)
                    out = store.open_output_stream(path + ".ids")
                rows, first = batch.iloc[start:start + TEXTS], len(offsets) - 1
                for ids in encoder.encode(rows["text"].fillna("").tolist()):
                    out.write(ids + end)
                    offsets.append(offsets[-1] + (len(ids) + len(end)) // len(end))
                yield pd.DataFrame({"doc_id": rows["doc_id"], "part": part, "file": file, "place": range(first, first + len(rows)),
                                    "n_ids": np.diff(offsets[first:]), "dtype": dtype})
        if encoder is not None:
            out.close()
            with store.open_output_stream(path + ".offsets") as out:
                out.write(np.array(offsets, "<i8").tobytes())

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return written(ordered.mapInPandas(encode, "doc_id long, part int, file string, place long, n_ids long, dtype string"), "token-documents")


def part_bases(documents: DataFrame) -> DataFrame:
    """The number of ids in all parts before each part; the driver adds up one number per part."""
    totals = documents.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    bases = accumulate((row["n"] for row in totals), initial=0)
    return documents.sparkSession.createDataFrame([(row["part"], base) for row, base in zip(totals, bases)], "part int, base long")


def read_token_files(documents: DataFrame) -> DataFrame:
    """Reads every document back from its files: doc_id, start (in the whole data set), n_tokens, ids_crc32.

    The checksum covers the ids as unsigned 32-bit little-endian integers.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, rows in batch.groupby("file", sort=False):
                ids, offsets = open_numbers(file + ".ids", rows["dtype"].iloc[0]), open_numbers(file + ".offsets", "<i8")
                starts, ends = offsets[rows["place"]], offsets[rows["place"] + 1]
                yield pd.DataFrame({"doc_id": rows["doc_id"], "start": rows["base"] + starts, "n_tokens": ends - starts,
                                    "ids_crc32": [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]})

    return (documents.join(part_bases(documents), "part")
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_token_files(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as token files and reads them back."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, sf_dir, "documents")
    return read_token_files(write_token_files(docs, tokenizer, fresh_path(spark, "token-files"), word_parts=WORD_PARTS))
