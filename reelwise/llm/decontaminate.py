"""Benchmark decontamination: find test passages in training texts with a positional index.

Test items are cut into phrases of ten consecutive words. The corpus is indexed by the
terms that can find them: for each phrase its rarest terms, judged by how often they
occur in the whole corpus. The index keeps every position of these terms in every text.
A phrase may stand where the position lists of its rarest terms, each moved back by the
term's place in the phrase, meet at one start. Texts with such places are then read there to
tell whether the phrase stands word for word. The search itself shuffles terms and positions
and never texts.

Defined cases: a text that is null, empty or without words has no hits, and an item
without words has no phrases. An item of one to nine words is one phrase. Repeated items
and texts count alike, and rows under one document id are one document with all its hits.
Rows without an item id are found but not listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelwise.llm.words import text_words
from reelwise.session import new_output_dir
from reelwise.sources.tables import read_table

PHRASE_WORDS = 10
RAREST = 2
# A test set's table with up to so many rows of a term or a phrase is sent to every executor.
BROADCAST_ROWS = 500_000


def small(table: DataFrame) -> DataFrame:
    """Broadcast ``table`` in a join if it is small; leave the choice to Spark otherwise."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def item_phrases(items: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """``item_id``, ``phrase_id`` and ``phrase`` (its words) for every window of every item."""
    words = items.select("item_id", text_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return (words.select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start"), length).alias("phrase"))
            .select("item_id", F.xxhash64("phrase").alias("phrase_id"), "phrase").distinct())


def text_positions(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_id``, ``position`` and ``term`` of every word of every text.

    ``text_id`` tells texts under one document id apart.
    """
    words = documents.select("doc_id", F.xxhash64("text").alias("text_id"), text_words(F.col("text")).alias("words"))
    return words.select("doc_id", "text_id", F.posexplode("words").alias("position", "term"))


def rarest_terms(documents: DataFrame, phrases: DataFrame, rarest: int = RAREST) -> DataFrame:
    """``phrase_id``, ``length``, ``term``, ``offset`` and ``rank`` of each phrase's rarest terms."""
    distinct = phrases.select("phrase_id", "phrase").dropDuplicates(["phrase_id"])
    terms = distinct.select("phrase_id", F.size("phrase").alias("length"), F.posexplode("phrase").alias("offset", "term"))
    tokens = documents.select(F.explode(text_words(F.col("text"))).alias("term"))
    frequency = tokens.join(small(terms.select("term").distinct()), "term").groupBy("term").count()
    by_rarity = Window.partitionBy("phrase_id").orderBy(F.coalesce("count", F.lit(0)), "term", "offset")
    return (terms.join(frequency, "term", "left").withColumn("rank", F.row_number().over(by_rarity))
            .filter(F.col("rank") <= rarest).select("phrase_id", "length", "term", "offset", "rank"))


def positional_index(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Every position of ``terms`` in every text."""
    return text_positions(documents).join(small(terms), "term")


def find_phrases(index: DataFrame, anchors: DataFrame, slack: int = 0) -> DataFrame:
    """Where the phrases' rarest terms meet: ``doc_id``, ``text_id``, ``phrase_id``, ``start``, ``length``.

    With ``slack`` the terms may stand up to that many words out of place, which finds
    edited passages too.
    """
    here = F.col("position") - F.col("offset")
    # Only the rarest term fixes a start; the others may meet it within the slack.
    starts = F.when(F.col("rank") == 1, F.array(here)).otherwise(F.sequence(here - slack, here + slack)) if slack else F.array(here)
    flags = F.array(*[F.lit(1 << k) for k in range(RAREST)])
    return (index.join(small(anchors), "term")
            .select("doc_id", "text_id", "phrase_id", "length", "rank", F.explode(starts).alias("start"))
            .filter("start >= 0")
            .groupBy("doc_id", "text_id", "phrase_id", "start")
            .agg(F.bit_or(F.element_at(flags, F.col("rank"))).alias("met"), F.max("length").alias("length"))
            .filter(F.col("met") == 2 * F.element_at(flags, F.least("length", F.lit(RAREST))) - 1)
            .drop("met"))


def exact_phrases(documents: DataFrame, found: DataFrame) -> DataFrame:
    """The places ``found`` where the phrase stands word for word: ``doc_id``, ``phrase_id``, ``start``, ``length``."""
    places = found.groupBy(F.col("doc_id").alias("found_id"), "text_id").agg(F.collect_list(F.struct("phrase_id", "start", "length")).alias("places"))
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_id"), "text").join(places, "text_id")
    words = texts.filter(F.col("doc_id").eqNullSafe(F.col("found_id"))).select("doc_id", text_words(F.col("text")).alias("words"), "places")
    exact = F.filter("places", lambda p: F.xxhash64(F.slice("words", p["start"] + 1, p["length"])) == p["phrase_id"])
    return words.select("doc_id", F.explode(exact).alias("place")).select("doc_id", "place.*")


def contaminated_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """For every document with a test phrase: ``n_hit``, the words inside phrases, and
    ``items``, the sorted ids of the items that they come from."""
    spark = documents.sparkSession
    path = new_output_dir(spark, "decontaminate")
    phrases = item_phrases(items)
    phrases.write.parquet(f"{path}/phrases")
    phrases = spark.read.parquet(f"{path}/phrases")
    rarest_terms(documents, phrases).write.parquet(f"{path}/anchors")
    anchors = spark.read.parquet(f"{path}/anchors")
    positional_index(documents, anchors.select("term").distinct()).write.parquet(f"{path}/index")
    find_phrases(spark.read.parquet(f"{path}/index"), anchors).write.parquet(f"{path}/found")
    matches = exact_phrases(documents, spark.read.parquet(f"{path}/found"))
    matches.write.parquet(f"{path}/matches")
    matches = spark.read.parquet(f"{path}/matches")
    covered = F.transform(F.collect_set(F.struct("start", "length")),
                          lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1))
    hits = matches.groupBy("doc_id").agg(F.size(F.array_distinct(F.flatten(covered))).cast("long").alias("n_hit"))
    # The items of a phrase are one list, so a phrase that many items share adds one row to a document.
    items_of = phrases.groupBy("phrase_id").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    listed = (matches.select("doc_id", "phrase_id").distinct().join(small(items_of), "phrase_id")
              .groupBy("doc_id").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    return hits.join(listed.withColumnRenamed("doc_id", "listed_id"), F.col("doc_id").eqNullSafe(F.col("listed_id"))).drop("listed_id")


def benchmark_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    documents = read_table(spark, folder, "documents")
    found = contaminated_documents(documents, read_table(spark, folder, "benchmark"))
    counted = documents.select(F.col("doc_id").alias("id"), F.size(text_words(F.col("text"))).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (counted.join(found, F.col("id").eqNullSafe(F.col("doc_id")), "left")
            .select(F.col("id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))
