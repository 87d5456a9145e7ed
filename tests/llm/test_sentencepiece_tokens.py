import gc
import os

import pyarrow as pa
import sentencepiece

from tests.llm.rows import ODD, documents, prose
from tidemark.llm.sentencepiece_tokens import PieceLattice, encode_texts, lattice_of

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ENGLISH = "The  quick (brown) fox's 12,345 jumps -- over\nthe lazy dog!!! aaaaaaaaaa aaaa ▁marked▁ http://example.org/a?b=c "


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    rows = [(1, ENGLISH), (2, ENGLISH * 3), (3, prose(1, 300)), (4, " "), (5, "\n\n \n"), (6, "ĳ ﬁ ０ é ​ <s> <unk> <0x41>"), *ODD]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    expected = [(doc_id, library.encode(text or ""), (text or "").replace("▁", " ")) for doc_id, text in rows]
    found = [(row.doc_id, row.token_ids, row.text) for row in encode_texts(documents(spark, rows), MODEL).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_a_full_store_keeps_the_words_in_use(monkeypatch):
    lattice, learned = lattice_of(MODEL), []
    learn = lattice.learn
    monkeypatch.setattr(lattice, "MAX_WORDS", 3)
    monkeypatch.setattr(lattice, "learn", lambda words: learned.append(words) or learn(words))
    lattice.encode(["the quick fox"])
    assert lattice.encode(["the dog"])[0].tolist() == sentencepiece.SentencePieceProcessor(model_file=MODEL).encode("the dog")
    assert learned == [{"▁the", "▁quick", "▁fox"}, {"▁dog"}]
    assert lattice_of(MODEL) is lattice


def test_workers_drop_their_tables_after_the_job(spark):
    def tables(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([sum(isinstance(x, PieceLattice) for x in gc.get_objects())] * len(batch))], ["n"])

    docs = documents(spark, [(k, prose(k, 50)) for k in range(8)]).repartition(8)
    assert len(encode_texts(docs, MODEL).collect()) == 8
    assert {row.n for row in spark.range(0, 8, 1, 8).mapInArrow(tables, "n long").collect()} == {0}


def test_empty_table(spark):
    assert encode_texts(documents(spark, []), MODEL).collect() == []
