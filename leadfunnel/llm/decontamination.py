"""Benchmark decontamination with a positional inverted index.

Every window of consecutive test words is searched by its rarest term.  The index holds the
positions of those terms in all training texts, so common words are never stored.  A term's
positions, less its place in the test item, give the alignments at which the item may occur;
each is then checked word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadfunnel.llm.texts import ascii_lower
from leadfunnel.session import store

#: Everything that is not a digit, an ASCII letter or a character beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text in order, with an empty one where it begins or ends with a separator."""
    return F.split(text, SEPARATORS)


def word_count(split: Column) -> Column:
    """The number of ``words`` that are not empty; 0 for null."""
    blank = F.when(split[0] == "", 1).otherwise(0) + F.when(F.element_at(split, -1) == "", 1).otherwise(0)
    return F.greatest(F.coalesce(F.size(split) - blank, F.lit(0)), F.lit(0)).cast("long")


def test_items(benchmark: DataFrame, window: int) -> DataFrame:
    """(item, item_id, terms, span): lower-cased words of each test item, and how many make a window.

    Items without words are left out.  ``item`` numbers the rows, so ids may repeat or be null.
    """
    terms = F.filter(words(ascii_lower(F.col("text"))), lambda word: word != "")
    items = benchmark.select("item_id", terms.alias("terms")).distinct().where(F.size("terms") > 0)
    return items.select(
        F.monotonically_increasing_id().alias("item"), "item_id", "terms", F.least(F.size("terms"), F.lit(window)).alias("span")
    )


def rarest_terms(documents: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """(term, item, place): the rarest term of each window and its place in the item.

    Terms are ranked by how often they occur in all of ``documents``.  A window with a term that
    never occurs can't be found, and is left out.
    """
    placed = items.select("item", (F.size("terms") - F.col("span")).alias("last"), F.posexplode("terms").alias("place", "term"))
    terms = store(placed.select("term").distinct(), "test-terms")
    tokens = documents.select(F.explode(words(F.col("text"))).alias("word"))
    frequency = tokens.select(ascii_lower(F.col("word")).alias("term")).join(terms, "term").groupBy("term").agg(F.count("*").alias("n"))
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    rank = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "term")
    ranked = placed.join(frequency, "term", "left").select("item", "place", "last", F.min(rank).over(ahead).alias("rarest"))
    found = ranked.where("place <= last and rarest.n > 0")
    return found.select("rarest.term", "item", "rarest.place").distinct()


def positional_index(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, doc_id, position): where the given terms occur in the training texts."""
    tokens = documents.select("doc_id", F.posexplode(words(F.col("text"))).alias("position", "word"))
    return tokens.select("doc_id", "position", ascii_lower(F.col("word")).alias("term")).join(terms, "term")


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """(doc_id, n_words, n_hit, items, near_items, contaminated) for each document.

    A document word is hit when it lies in an occurrence of ``window`` consecutive words of a
    test item, or of all words of a shorter item.  ``items`` lists the ids, as sorted strings, of
    the items that occur so.  ``near_items`` lists items that don't, but of which three different
    rare terms follow each other within the item's length.  A document is contaminated if at
    least one word in ``one_in`` is hit.  Null texts have no words.
    """
    documents = documents.select("doc_id", "text")
    items = store(test_items(benchmark, window), "test-items")
    anchors = store(rarest_terms(documents, items, window), "test-anchors")
    index = store(positional_index(documents, anchors.select("term").distinct()), "positional-index")
    alignments = index.join(anchors, "term").groupBy("doc_id", "item").agg(
        F.collect_set(F.col("position") - F.col("place")).alias("shifts"),
        F.sort_array(F.collect_set(F.struct("position", "term"))).alias("places"),
    )
    three = lambda at: F.slice("places", at, 3)
    near = F.when(F.size("places") < 3, False).otherwise(
        F.exists(
            F.sequence(F.lit(1), F.greatest(F.size("places") - 2, F.lit(1))),
            lambda at: (F.size(F.array_distinct(three(at)["term"])) == 3)
            & (F.element_at(three(at)["position"], -1) - three(at)["position"][0] < F.size("terms")),
        )
    )
    searched = (
        alignments.join(items, "item")
        .select("doc_id", F.struct("item_id", "terms", "span", "shifts", near.alias("near")).alias("item"))
        .groupBy("doc_id")
        .agg(F.collect_list("item").alias("searched"))
    )

    def hit_words(item: Column) -> Column:
        """The positions in the document that lie in an occurring window of the item."""
        here = lambda at, start: (at >= 0) & (
            F.slice("words", F.greatest(at, F.lit(0)) + 1, item["span"]) == F.slice(item["terms"], start + 1, item["span"])
        )
        starts = F.sequence(F.lit(0), F.size(item["terms"]) - item["span"])
        occurring = lambda shift: F.filter(starts, lambda start: here(shift + start, start))
        covered = lambda shift, start: F.sequence(shift + start, shift + start + item["span"] - 1)
        return F.flatten(F.transform(item["shifts"], lambda shift: F.flatten(F.transform(occurring(shift), lambda start: covered(shift, start)))))

    # Only texts with an alignment are lower-cased and compared.
    text = F.when(F.col("searched").isNull(), F.col("text")).otherwise(ascii_lower(F.col("text")))
    compared = F.transform("searched", lambda x: F.struct(x["item_id"].alias("item_id"), x["near"].alias("near"), hit_words(x).alias("hit")))
    ids = lambda keep: F.sort_array(F.array_distinct(F.array_compact(F.filter("found", keep)["item_id"].cast("array<string>"))))
    found = (
        documents.join(searched, "doc_id", "left")
        .select("doc_id", "searched", words(text).alias("words"))
        .select("doc_id", word_count(F.col("words")).alias("n_words"), F.coalesce(compared, F.array()).alias("found"))
        .select(
            "doc_id",
            "n_words",
            F.size(F.array_distinct(F.flatten(F.col("found")["hit"]))).cast("long").alias("n_hit"),
            ids(lambda x: F.size(x["hit"]) > 0).alias("items"),
            ids(lambda x: (F.size(x["hit"]) == 0) & x["near"]).alias("near_items"),
        )
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))
    )
    # Stored, since a caller's filter would otherwise be moved below the comparison and repeat it.
    return store(found, "contamination")
