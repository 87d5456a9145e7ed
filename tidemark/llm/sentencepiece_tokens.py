"""SentencePiece token ids of whole texts, with forward tables shared between words.

A piece never reaches from one marked word into the next, so words can be encoded
on their own. The distinct new words of a batch are sorted, which lists them in
depth-first order of their trie. The forward table of a word, its best last piece
at every position, is kept up to the prefix that the next word has in common.

The path through the lattice follows merge order: a piece may follow another only
if no earlier merge would have joined across their border. That leaves exactly one
best last piece at each position, and the ids equal those of the library.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from weakref import WeakValueDictionary

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.files import read_table

MARK = "▁"
#: Marks with the characters up to the next mark; line breaks are never part of a longer piece.
MARKED_WORD = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n+")
NEVER = 1 << 40


class PieceLattice:
    """Encodes marked words with the pieces of a byte-pair model and decodes ids."""

    MAX_WORDS, MAX_PAIRS = 300_000, 500_000

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        count = model.get_piece_size()
        pieces = [model.id_to_piece(k) for k in range(count)]
        plain = [k for k in range(count) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
        self.ids = {pieces[k]: k for k in plain}
        self.ranks = {pieces[k]: -model.get_score(k) for k in plain}
        lengths: dict[str, set[int]] = {}
        for piece in self.ids:
            lengths.setdefault(piece[-3:], {1}).add(len(piece))
        for ending in [x for x in lengths if len(x) == 3]:
            lengths[ending] |= lengths.get(ending[1:], set())
        #: By the last three characters: the lengths of pieces that end so, longest first.
        self.lengths = {ending: sorted(x, reverse=True) for ending, x in lengths.items()}
        self.bytes = [model.piece_to_id(f"<0x{k:02X}>") for k in range(256)]
        self.surface = [b""] * count
        for k in plain:
            self.surface[k] = pieces[k].replace(MARK, " ").encode()
        for value, k in enumerate(self.bytes):
            self.surface[k] = bytes([value])
        self.edges: dict[str, tuple[list, list]] = {}
        #: By the numbers of two adjacent pieces, packed into one integer to save memory.
        self.apart: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}

    def _edges(self, piece: str) -> tuple[list, list]:
        """What stands at a piece's left and right edge while it is merged: (part, rank of the merge that ends it)."""
        if piece not in self.edges:
            parts, left, right = list(piece), [], []
            while len(parts) > 1:
                rank, k = min((self.ranks.get(a + b, NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
                if k == 0:
                    left.append((parts[0], rank))
                if k == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
            self.edges[piece] = [*left, (piece, NEVER)], [*right, (piece, NEVER)]
        return self.edges[piece]

    def stays_apart(self, first: str, second: str) -> bool:
        """Whether merging leaves a border between two adjacent pieces; of equal merges the left one goes first."""
        ends, starts, i, j, apart = self._edges(first)[1], self._edges(second)[0], 0, 0, True
        while apart and (i < len(ends) and j < len(starts)):
            (end, left_rank), (start, right_rank) = ends[i], starts[j]
            across = self.ranks.get(end + start, NEVER)
            apart = across == NEVER or across >= left_rank or across > right_rank
            if left_rank <= right_rank:
                i += 1
            else:
                j += 1
            if left_rank == right_rank == NEVER:
                break
        return apart

    def learn(self, words: set[str]) -> None:
        """Encodes words in sorted order, going on from the forward table of the shared prefix."""
        pieces, apart, lengths, last, numbers, before = self.ids, self.apart, self.lengths, [""], [0], ""
        for word in sorted(words):
            common, most = 0, min(len(before), len(word))
            while common < most and before[common] == word[common]:
                common += 1
            del last[common + 1:], numbers[common + 1:]
            for end in range(common + 1, len(word) + 1):
                ending = word[max(0, end - 3):end]
                for length in lengths.get(ending) or lengths.get(ending[1:]) or (1,):
                    start = end - length
                    if start < 0:
                        continue
                    piece = word[start:end]
                    number = pieces.get(piece)
                    if number is None:
                        if length > 1:
                            continue
                        number = len(self.surface) + ord(piece)
                    if start:
                        pair = numbers[start] << 32 | number
                        known = apart.get(pair)
                        if known is None:
                            if len(apart) >= self.MAX_PAIRS:
                                apart.clear()
                            known = apart[pair] = self.stays_apart(last[start], piece)
                        if not known:
                            continue
                    last.append(piece)
                    numbers.append(number)
                    break
            before, end, path = word, len(word), []
            while end:
                path.append(last[end])
                end -= len(last[end])
            self.words[word] = array("i", [k for piece in reversed(path) for k in self._piece_ids(piece)]).tobytes()

    def _piece_ids(self, piece: str) -> list[int]:
        return [self.ids[piece]] if piece in self.ids else [self.bytes[x] for x in piece.encode()]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [MARKED_WORD.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        distinct = {word for words in split for word in words}
        if len(self.words) >= self.MAX_WORDS:
            self.words = {word: self.words[word] for word in distinct if word in self.words}
        self.learn({word for word in distinct if word not in self.words})
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


#: The lattices in use in this process, by model file.
LATTICES: WeakValueDictionary[str, PieceLattice] = WeakValueDictionary()


def lattice_of(model_file: str) -> PieceLattice:
    """The lattice of a model: the one in use in this process, if there is one."""
    lattice = LATTICES.get(model_file)
    if lattice is None:
        lattice = LATTICES[model_file] = PieceLattice(sentencepiece.SentencePieceProcessor(model_file=model_file))
    return lattice


class SharedModel:
    """A model file on the executors, as a value to broadcast.

    A Python worker keeps a broadcast value as long as its tasks use it. So each task of a
    job finds the words and pairs of those before it, and later jobs get the memory back.
    """

    def __init__(self, name: str):
        self.name = name

    @cached_property
    def lattice(self) -> PieceLattice:
        return lattice_of(SparkFiles.get(self.name))


#: Texts whose new words are sorted and encoded together.
TEXTS = 500


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, token_ids, n_tokens and the text decoded from the ids, for every row.

    NULL and empty texts have no tokens and decode to an empty text. Decoding gives
    the text back, with U+2581, the mark for spaces, as a space. Repeated rows are
    encoded alike, other columns are ignored. The model file is sent to the executors.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    shared = docs.sparkSession.sparkContext.broadcast(SharedModel(os.path.basename(model_file)))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = shared.value.lattice
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                ids = lattice.encode([text or "" for text in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(ids, pa.list_(pa.int32())), pa.array([len(x) for x in ids], pa.int64()),
                     pa.array([lattice.decode(x) for x in ids], pa.string())], ["doc_id", "token_ids", "n_tokens", "text"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(encoded, "doc_id long, token_ids array<int>, n_tokens long, text string"))


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of all documents with the 32,000-piece model of ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_texts(read_table(spark, sf_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
