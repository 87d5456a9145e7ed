import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import ODD, documents, prose
from tidemark.llm.token_files import WORD_PARTS, WordEncoder, read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("parts", [None, WORD_PARTS])
def test_files_hold_all_ids_in_order(spark, scratch, parts):
    rows = [(k, prose(k, 30)) for k in range(30, 0, -1)] + [(40, "It's 3:00 o'clock,\x1cnow\x85then <|endoftext|>"), *ODD]
    tokenizer, expected, start = Tokenizer.from_file(TOKENIZER), [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    written = write_token_files(documents(spark, rows), TOKENIZER, scratch + "/ids", word_parts=parts)
    found = sorted((tuple(row) for row in read_token_files(written).collect()), key=lambda row: row[1])
    assert found == expected
    parts = sorted({(row.part, row.file) for row in written.collect()})
    flat = np.concatenate([np.memmap(file + ".ids", "<u2", "r") for _, file in parts])
    assert len(flat) == start and (flat == 2).sum() >= len(rows)


def test_words_cut_into_parts_have_the_same_ids():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = ["I'M sure THEY'RE here'st, it's 'S", "a1b22-c_d!?x", "Été ÀB² 1½ªº µ×÷ \xad\x7fß", "Ünder ẞ ÀB's İx", "<|startoftext|>It's<|endoftext|>", "''ll 'd'", "\x7f\x00a\x01"]
    found = WordEncoder(tokenizer, np.dtype("<u2"), WORD_PARTS).encode(texts)
    assert [np.frombuffer(x, "<u2").tolist() for x in found] == [tokenizer.encode(x, add_special_tokens=False).ids for x in texts]


def test_empty_table(spark, scratch):
    assert read_token_files(write_token_files(documents(spark, []), TOKENIZER, scratch + "/ids")).collect() == []
