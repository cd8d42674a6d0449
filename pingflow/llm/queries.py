"""Each operator over a folder of input tables, as ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as Parquet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingflow.llm import decision_list, decontamination, filter_audit, minhash_groups, ngram_join, packing, prefix_trie, quality_crf, secret_scan, token_matrix, toxicity, url_filter, warc
from pingflow.llm.staging import staged

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _fold(modulus: int, held_out: int) -> Column:
    """Whether a doc_id's label is kept from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == held_out


def _predicted(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is; labels of one id in three are held out to measure that."""
    docs, held_out = _read(spark, data_dir, "documents"), _fold(3, 1)
    model = quality_crf.fit(docs, _read(spark, data_dir, "labels").where(~held_out))
    return _predicted(quality_crf.scored(docs, model), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is; labels of one id in five are held out to measure that."""
    docs, held_out = _read(spark, data_dir, "documents"), _fold(5, 0)
    model = toxicity.fit(spark, docs, _read(spark, data_dir, "labels").where(~held_out))
    return _predicted(toxicity.scored(docs, model), held_out)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which page addresses to crawl: by rule where one fits, else by the character model."""
    return url_filter.filtered(_read(spark, data_dir, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 to 8,192 tokens."""
    return packing.pack_documents(_read(spark, data_dir, "documents"))


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as rows of 2,048 token ids with segment bounds and positions."""
    return token_matrix.token_matrix(_read(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the fixed limits and the learned quality rules keep."""
    return decision_list.judged(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to."""
    return ngram_join.near_duplicates(spark, _read(spark, data_dir, "documents"))


def sketched_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-identical documents of each document, and the one of each that stays."""
    return minhash_groups.near_duplicates(spark, _read(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, with a digest of the items found."""
    found = decontamination.benchmark_hits(spark, _read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each page's capture holds after a round trip through web archives."""
    page = lambda c: F.nullif(F.regexp_extract(c, r"(-?\d+)$", 1), F.lit("")).cast("long")
    return warc.archived_pages(spark, _read(spark, data_dir, "pages")).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials, as counts and places."""
    found = secret_scan.scanned(_read(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(places(known).cast("binary"), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists, comma-joined; a node's lists follow each other in order."""
    node, digest = None, hashlib.sha256()
    finished = lambda: pa.record_batch({"node_id": [node], "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for name, ids in zip(batch.column("node_id").to_pylist(), batch.column("ids").to_pylist()):
            if name == node:
                digest.update(b",")
            elif node is not None:
                yield finished()
            if name != node:
                node, digest = name, hashlib.sha256()
            digest.update(ids.encode())
    if node is not None:
        yield finished()


def shared_beginnings(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """The trie of ``conversations`` (conv_id, turns), each node with a digest of the ids of the
    conversations that end there."""
    # Ids are joined block by block, so that a task never holds those of a conversation that many repeat.
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = prefix_trie.last_nodes(conversations).groupBy("node_id", F.shiftright("conv_id", 12).alias("block")).agg(ids.alias("ids"))
    digests = blocks.repartition("node_id").sortWithinPartitions("node_id", "block").select("node_id", "ids").mapInArrow(_digests, "node_id string, ends_sha256 string")
    return prefix_trie.trie(spark, conversations).join(digests, "node_id", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, in every order."""
    lists = filter_audit.failing_lists(spark, _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))
    return filter_audit.audit(staged(spark, lists, "failing-lists"))
