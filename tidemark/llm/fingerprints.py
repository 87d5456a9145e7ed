"""Document fingerprints from closed syncmers: anchors that depend on the words at their place only.

A run of four words is an anchor if the smallest hash among its three word pairs is that of the
first or the last pair. No neighbouring text has a say in this. So a passage has the same
anchors in every document, and a change moves or removes only the anchors that it touches.

A fingerprint has all anchors of a text, each with its position, so that even a short passage
of a long text counts. Two texts are compared by the anchors that they share in about the same order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ordering import with_position
from tidemark.sources.files import read_table

#: A word, of which very long ones count as several. Beyond U+0DFF, where most scripts need no spaces, a word is one character.
WORD = r"[!-\u0DFF]{1,12}|\S"
RUN = 4
#: Shared anchors may be moved by this part of the text more or less than most others.
SLACK = 8

POSITION_BITS = 32
#: Marks anchors of the right one of two texts. No position reaches this bit.
RIGHT = 2**31


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used for each element of an array."""
    return F.transform(F.array(value), use)[0]


def anchor(run_hash: Column, position: Column) -> Column:
    """31 bits of a run's hash above its position, as one number: numbers sort by hash."""
    return F.shiftleft(run_hash.bitwiseAND(F.lit(2**31 - 1)), POSITION_BITS).bitwiseOR(position.cast("long"))


def hash_of(found: Column) -> Column:
    return F.shiftright(found, POSITION_BITS)


def position_of(found: Column) -> Column:
    return found.bitwiseAND(F.lit(2**POSITION_BITS - 1))


def syncmers(words: Column) -> Column:
    """All anchors of an array of words, with NULL where a run is none."""
    def chosen(pairs: Column) -> Column:
        def run(first: Column, k: Column) -> Column:
            last = F.get(pairs, k + 2)
            return F.when(F.least(first, last) <= F.when(last.isNotNull(), F.get(pairs, k + 1)), anchor(F.xxhash64(first, last), k))

        return F.transform(pairs, run)

    pairs = with_value(F.transform(words, lambda word: F.xxhash64(word)),
                       lambda x: F.zip_with(x, F.slice(x, 2, F.greatest(F.size(x), F.lit(1))), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))))
    return with_value(pairs, chosen)


def fingerprint(text: Column) -> Column:
    """All anchors of a text, an array of numbers in ascending order. Of repeated runs the first counts.

    A text of one to three words has one anchor, the whole text. Without words there is none.
    """
    def first(found: Column) -> Column:
        return F.filter(found, lambda x, k: (k == 0) | (hash_of(x) != hash_of(F.get(found, k - 1))))

    def made(words: Column) -> Column:
        short = F.filter(F.array(F.when(F.size(words) > 0, anchor(F.xxhash64(words), F.lit(0)))), lambda x: x.isNotNull())
        return F.when(F.size(words) < RUN, short).otherwise(with_value(F.sort_array(F.array_compact(syncmers(words))), first))

    return with_value(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), made)


def likeness(left: Column, right: Column) -> Column:
    """How much two texts have in common by their fingerprints, from 0 to 1; 1 for two texts without words.

    It is the share of their anchors that are in both texts and moved by about as much as most others.
    """
    def compared(both: Column) -> Column:
        sides = both["left"], both["right"]
        merged = F.sort_array(F.concat(sides[0], F.transform(sides[1], lambda x: x.bitwiseOR(F.lit(RIGHT)))))
        reach = F.greatest(*(F.array_max(F.transform(x, position_of)) for x in sides)) / SLACK
        anchors = F.size(sides[0]) + F.size(sides[1])
        known = F.struct(with_value(merged, moved).alias("moves"), reach.alias("reach"))
        return F.when(anchors == 0, 1.0).otherwise(2 * with_value(known, in_place) / anchors)

    def moved(merged: Column) -> Column:
        """How far each shared anchor moved: its two places are neighbours, the left text's first."""
        def move(x: Column, k: Column) -> Column:
            following = F.get(merged, k + 1)
            return F.when(hash_of(x) == hash_of(following), x - following + RIGHT)

        return F.sort_array(F.array_compact(F.transform(merged, move)))

    def in_place(known: Column) -> Column:
        usual = F.get(known["moves"], F.floor(F.size(known["moves"]) / 2).cast("int"))
        return with_value(F.struct(known["moves"].alias("moves"), (usual - known["reach"]).alias("low"), (usual + known["reach"]).alias("high")),
                          lambda x: F.size(F.filter(x["moves"], lambda move: move.between(x["low"], x["high"]))))

    return with_value(F.struct(left.alias("left"), right.alias("right")), compared)


def as_text(found: Column) -> Column:
    """A fingerprint as hexadecimal numbers with spaces between them."""
    return F.array_join(F.transform(found, lambda x: F.hex(x)), " ")


def with_neighbours(docs: DataFrame) -> DataFrame:
    """Every row's doc_id, text and n_chars with its neighbour's text, next_text.

    The neighbour is the next document by doc_id, after the last one the first. Equal rows count as
    one neighbour. Texts are shuffled twice, as a row's own and as its neighbour's.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.md5(text))
    ids = docs.select("doc_id", key.alias("key"), F.length(text).alias("n_chars")).distinct()
    order = with_position(ids, [F.col("doc_id").asc_nulls_first(), F.col("key")], "place")
    before = F.when(F.col("place") == 1, order.count()).otherwise(F.col("place") - 1)
    borrowers = order.join(order.select(F.col("key").alias("next_key"), before.alias("place")), "place")
    texts = docs.select(key.alias("key"), text.alias("text"))
    following = (texts.withColumnRenamed("key", "next_key").join(borrowers.hint("merge"), "next_key")
                 .select("key", "doc_id", "n_chars", F.col("text").alias("next_text")).dropDuplicates(["key"]))
    return texts.join(following.hint("merge"), "key")


def quarter() -> Column:
    return F.floor(F.col("n_chars") / 4).cast("int")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they hold when the last quarter of a text is replaced.

    The replacement is the beginning of the next document. ``near_edited`` compares a text with
    the edited one, ``near_next`` with the next document.
    """
    edited = F.concat(F.left("text", F.col("n_chars") - quarter()), F.left("next_text", quarter()))
    both = (with_neighbours(read_table(spark, sf_dir, "documents")).withColumn("edited", edited)
            .withColumns({"anchors": fingerprint(F.col("text")), "edited_anchors": fingerprint(F.col("edited")),
                          "next_anchors": fingerprint(F.col("next_text"))}))
    return both.select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       as_text(F.col("anchors")).alias("fingerprint"), as_text(F.col("edited_anchors")).alias("edited_fingerprint"),
                       likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
                       likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"))
