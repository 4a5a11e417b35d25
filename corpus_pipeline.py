"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents that it keeps, with the
columns of ``documents``; the last returns training sequences with the documents in each.
``run`` writes every stage's result as Parquet to the session's shared folder and goes on
from the written table, so a lost executor costs at most the stage at hand.

Defined cases: a null, empty or letterless text goes in the language stage, and so
does one in none of the labelled languages. Rows that share
an id, or have none, are judged each by its own text. Further columns are carried along.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.decontaminate import contaminated_documents, small
from reelwise.llm.language import FOREIGN, UNKNOWN, predict_languages
from reelwise.llm.near_duplicates import near_duplicate_classes
from reelwise.llm.packing import pack_documents
from reelwise.llm.toxicity import score_toxicity
from reelwise.session import new_output_dir
from reelwise.sources.tables import read_table


def as_documents(docs: DataFrame) -> DataFrame:
    """Put whole rows into one column, ``document``, so that no further column can clash with a stage's own."""
    return docs.select("doc_id", "text", "lang", F.struct(*docs.columns).alias("document"))


def with_keys(docs: DataFrame) -> DataFrame:
    """``document``, its ``key``, and ``shared``, true where other rows have the same id.

    The key is the document's id. A shared or missing id cannot tell texts apart, so there
    it is a hash of id and text.
    """
    ids = docs.groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("id"), F.lit(True).alias("shared"))
    own = F.when(F.col("shared").isNull(), F.col("doc_id"))
    return (as_documents(docs).join(small(ids), F.col("doc_id").eqNullSafe(F.col("id")), "left")
            .select("document", "shared", F.coalesce(own, F.xxhash64("doc_id", "text")).alias("key")))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that score as toxic; all labels may teach the model."""
    scored = score_toxicity(as_documents(docs), read_table(spark, folder, "labels"), ["document"])
    return scored.filter("predicted = 0").select("document.*")


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents in which no language can be told: those without a letter, and
    those that a network trained on the labelled ones finds to be in none of their languages.

    If no document has a language to learn from, all others stay.
    """
    known = docs.filter(F.col("lang") != UNKNOWN)
    predicted = predict_languages(as_documents(docs), known, ["document"], unlearned=None, foreign=FOREIGN)
    return predicted.filter(~F.col("lang_pred").eqNullSafe(UNKNOWN)).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class, that with the smallest key, and one of equal rows."""
    keyed = with_keys(docs)
    classes = near_duplicate_classes(keyed.select(F.col("key").alias("doc_id"), "document.text"))
    copies = classes.filter("class_id <> doc_id").select(F.col("doc_id").alias("key"))
    kept = keyed.join(copies, "key", "left_anti")
    return kept.filter("shared IS NULL").unionByName(kept.filter("shared").dropDuplicates(["key"])).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    keyed = with_keys(docs)
    found = contaminated_documents(keyed.select(F.col("key").alias("doc_id"), "document.text"), read_table(spark, folder, "benchmark"))
    return keyed.join(found.select(F.col("doc_id").alias("key")), "key", "left_anti").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run_stages(spark: SparkSession, folder: str) -> list[DataFrame]:
    """The documents in ``folder`` and the written result of each stage."""
    path = new_output_dir(spark, "corpus_pipeline")
    results = [read_table(spark, folder, "documents")]
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, results[-1], folder).write.parquet(f"{path}/{number}")
        results.append(spark.read.parquet(f"{path}/{number}"))
    return results


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    return run_stages(spark, folder)[-1]


def report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline and return, per stage, the documents and characters that it kept and dropped.

    A null text has no characters. What packing keeps is counted in the sequences themselves.
    """
    *documents, sequences = run_stages(spark, folder)
    sizes = [docs.agg(F.count("*").alias("documents"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("characters"))
             for docs in documents]
    # A character is a byte that neither continues another one nor ends a document.
    characters = F.length(F.regexp_replace(F.decode("tokens", "ISO-8859-1"), r"[\x80-\xBF\xFF]", ""))
    begun = F.size(F.filter("starts", lambda start: start == 0))
    sizes.append(sequences.agg(F.coalesce(F.sum(begun), F.lit(0)), F.coalesce(F.sum(characters), F.lit(0))))
    counts = [tuple(size.first()) for size in sizes]
    rows = [(number, name, kept[0], given[0] - kept[0], kept[1], given[1] - kept[1])
            for number, ((name, _), (given, kept)) in enumerate(zip(STAGES, pairwise(counts), strict=True), 1)]
    return spark.createDataFrame(rows, "position int, stage string, documents_kept bigint, documents_dropped bigint, "
                                       "characters_kept bigint, characters_dropped bigint")
