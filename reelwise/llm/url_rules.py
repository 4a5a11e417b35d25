"""Allow and block rules for URLs, kept as sorted digests in memory-mapped files.

A rule is a host and a path, such as ``example.org/es/``. It fits its host and all
subdomains when the URL's path starts with its path; the longest rule that fits decides.
The rules lie in files that Spark hands to every executor: the sorted 64-bit xxhash keys
of the rules, and their full strings. Tasks map a file into memory, look up all hosts
and path prefixes of a batch of URLs by binary search, and compare the full strings, so
that a collision of keys never decides. A file holds at most ``FILE_RULES`` rules and a
longer list takes several, read one after the other.

Defined cases: a URL that is null or has no ``://`` has an empty host and path and no
rule. Without a rule the verdict is ``allow``. Of equal rules with different verdicts
``block`` wins. Of rules of equal length the longer host wins.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.sources.tables import read_table

FILE_RULES = 2_000_000

# Verdict by host and path.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_parts(url):
    """Host and path of a URL column: the host's letters A-Z in lower case, the path without query and fragment."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def write_rules(rules: list[tuple[str, bool]], path: str) -> None:
    """Write (rule, blocked) pairs: number of rules, sorted keys, string bounds, verdicts, strings."""
    keyed = sorted((xxhash.xxh64_intdigest(rule.encode()), rule.encode(), blocked) for rule, blocked in rules)
    texts = [rule for _, rule, _ in keyed]
    with open(path, "wb") as file:
        np.array([len(keyed)], np.uint64).tofile(file)
        np.array([key for key, _, _ in keyed], np.uint64).tofile(file)
        np.cumsum([0, *map(len, texts)]).astype(np.uint64).tofile(file)
        np.array([blocked for _, _, blocked in keyed], np.uint8).tofile(file)
        file.write(b"".join(texts))


class RuleFile:
    """A file of ``write_rules``, mapped into memory."""

    def __init__(self, path: str):
        whole = np.memmap(path, np.uint8, "r")
        count = int(whole[:8].view(np.uint64)[0])
        self.keys = whole[8:8 + 8 * count].view(np.uint64)
        self.bounds = whole[8 + 8 * count:16 + 16 * count].view(np.uint64)
        self.blocked = whole[16 + 16 * count:16 + 17 * count]
        self.texts = whole[16 + 17 * count:]

    def find(self, texts: list[bytes]) -> np.ndarray:
        """The number of each text's rule, or -1."""
        keys = np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64)
        at = np.searchsorted(self.keys, keys)
        found = np.full(len(texts), -1)
        for i in np.flatnonzero(at < len(self.keys)):
            # Several rules may share a key; the full string tells them apart.
            place = int(at[i])
            while place < len(self.keys) and self.keys[place] == keys[i]:
                if self.texts[int(self.bounds[place]):int(self.bounds[place + 1])].tobytes() == texts[i]:
                    found[i] = place
                    break
                place += 1
        return found


def share_rules(rules: DataFrame) -> tuple[list[str], list[int]]:
    """Write ``rules`` (host, path, verdict) to files that every executor gets; returns
    their names and the lengths, in characters, that the rules' paths have."""
    spark = rules.sparkSession
    text = F.concat("host", "path")
    distinct = (rules.filter(F.col("host").isNotNull() & F.col("path").isNotNull())
                .groupBy(text.alias("rule")).agg(F.max(F.col("verdict") == "block").alias("blocked"),
                                                 F.collect_set(F.length("path")).alias("lengths")))
    files = -(-distinct.count() // FILE_RULES)
    names: list[str] = []
    lengths: set[int] = set()
    # Executors may ask for the files as long as the session lasts; Spark clears this folder at its end.
    folder = tempfile.mkdtemp(dir=SparkFiles.getRootDirectory())
    for k in range(files):
        rows = distinct.filter(F.pmod(F.xxhash64("rule"), F.lit(files)) == k).collect()
        lengths.update(n for row in rows for n in row["lengths"])
        names.append(f"url-rules-{uuid.uuid4().hex}")
        write_rules([(row["rule"], bool(row["blocked"])) for row in rows], os.path.join(folder, names[-1]))
        spark.sparkContext.addFile(os.path.join(folder, names[-1]))
    return names, sorted(lengths, reverse=True)


def judge_urls(pages: DataFrame, rules: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, ``host``, ``path``, ``rule`` and ``verdict`` for every row; reads column ``url``."""
    names, lengths = share_rules(rules)

    def candidates(host: str, path: str) -> list[str]:
        """What a rule for this URL may be, the longest first."""
        labels = host.split(".")
        hosts = [".".join(labels[i:]) for i in range(len(labels))]
        found = {(len(h) + n, len(h), h + path[:n]) for h in hosts for n in lengths if n <= len(path)}
        return [text for _, _, text in sorted(found, reverse=True)]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = [RuleFile(SparkFiles.get(name)) for name in names]
        for batch in batches:
            tried = [candidates(h, p) if h else [] for h, p in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)]
            texts = [text for one in tried for text in one]
            encoded = [text.encode() for text in texts]
            verdicts = np.zeros(len(texts), np.int8)  # 0: no such rule, 1: allow, 2: block
            for file in files:
                place = file.find(encoded)
                verdicts[place >= 0] = 1 + file.blocked[place[place >= 0]]
            rule, verdict, first = [], [], 0
            for one in tried:
                hits = np.flatnonzero(verdicts[first:first + len(one)])
                rule.append(one[hits[0]] if len(hits) else None)
                verdict.append("block" if len(hits) and verdicts[first + hits[0]] == 2 else "allow")
                first += len(one)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], batch.column(0), batch.column(1), pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                [*batch.schema.names[2:], "host", "path", "rule", "verdict"])

    host, path = url_parts(F.col("url"))
    schema = pages.select(*keep).schema
    for name in ("host", "path", "rule", "verdict"):
        schema = schema.add(name, "string")
    return pages.select(host.alias("url_host"), path.alias("url_path"), *keep).mapInArrow(judge, schema)


def page_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the rules for sites and languages."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules, ["page_id"])
