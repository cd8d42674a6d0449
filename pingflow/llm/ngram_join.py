"""Groups of near-identical documents: an exact Jaccard join on word shingles.

The global order of shingle hashes is cut into fragments, and every step works fragment by
fragment:

1. Each fragment finds which of its shingles occur in several different documents, and in
   how many.  A posting takes eight bytes there: part of the shingle's and part of the
   document's hash.
2. With shingles ordered from rare to frequent, two documents that reach the threshold share
   one within the first ``n - ceil(threshold * n) + 1`` of each.  Documents that share such a
   shingle meet in a group.
3. A large group is cut into blocks, each with the group's first document, so that near copies
   of one text are joined with work in proportion to their number.  Only documents that are then
   still apart from most of their group are compared with the group's other blocks.
4. In a block, overlaps are counted fragment by fragment and summed per pair.  It passes on
   links that span the block's connected documents, not all its pairs.

Identical documents count as one throughout, so a text copied a million times costs what one
copy costs.  Truncated hashes can only add candidates; a link rests on whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingflow.llm import textbytes as tb
from pingflow.llm.staging import sized, staged

#: A shingle has this many bits within a document: its row in a chunk takes the other ten.
SHINGLE_BITS = 54
#: In a posting, bits that tell shingles of a fragment apart; the others tell documents apart.
KEY_BITS = 28
TAGS = (1 << (64 - KEY_BITS)) - 1
#: Stands for the documents of a shingle that a large part of a task's documents have.
HOT = TAGS
HOT_SHARE, HOT_LEAST = 1 / 64, 32
FLUSH_POSTINGS = 1_000_000
#: Hot shingles travel to every task as a bitmap of this many bits, however many they are.
HOT_BITS = 1 << 24
#: Text whose postings make up one fragment, about: a task holds these at eight bytes a word.
FRAGMENT_TEXT = 128 << 20


def shingle_sets(chunk: tb.Chunk, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of a chunk by row and hash: (row, hash), and the rows' set sizes."""
    found = tb.words(chunk)
    full, first = tb.ngrams(found, n)
    short, alone = tb.whole_rows(found, n)
    rows = found.row[np.concatenate([first, alone])].astype(np.uint64)
    packed = np.sort((rows << np.uint64(SHINGLE_BITS)) | (np.concatenate([full, short]) >> np.uint64(64 - SHINGLE_BITS)))
    packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])] if len(packed) else packed
    row = (packed >> np.uint64(SHINGLE_BITS)).astype(np.int64)
    return row, packed & np.uint64((1 << SHINGLE_BITS) - 1), np.bincount(row, minlength=chunk.last - chunk.first)


def set_ids(row: np.ndarray, shingle: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit id for each row's set of shingles; 0 for none."""
    sums = np.zeros(len(shingle) + 1, np.uint64)
    np.cumsum(tb.mix(shingle + np.uint64(1)), out=sums[1:])
    ends = np.cumsum(sizes)
    return np.where(sizes > 0, tb.mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)), 0).astype(np.uint64)


def _prefix(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Shingles of each document, rare ones first, among which a partner shares one."""
    return sizes - -(-sizes * percent // 100) + 1


def _postings(batches: Iterator[pa.RecordBatch], n: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Rows (fragment, postings): for each shingle of each different document, key and tag."""
    shift = np.uint64(SHINGLE_BITS - KEY_BITS - bits)
    kept: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> pa.RecordBatch:
        token, tag = (np.concatenate(x) for x in zip(*kept))
        kept.clear()
        fragment = (token >> np.uint64(KEY_BITS)).astype(np.int32)
        order = np.argsort(fragment, kind="stable")
        packed = ((token & np.uint64((1 << KEY_BITS) - 1)) << np.uint64(64 - KEY_BITS) | tag)[order]
        ids, begins = np.unique(fragment[order], return_index=True)
        many = max(HOT_LEAST, HOT_SHARE * len(np.unique(tag)))
        return pa.record_batch({
            "fragment": pa.array(ids, pa.int32()),
            "postings": pa.array([_lighter(np.unique(x), many).tobytes() for x in np.split(packed, begins[1:])], pa.binary()),
        })

    for batch in batches:
        for chunk in tb.chunks(batch.column("text")):
            row, shingle, sizes = shingle_sets(chunk, n)
            if len(row):
                kept.append((shingle >> shift, (set_ids(row, shingle, sizes) % np.uint64(TAGS))[row]))
            if sum(len(x) for x, _ in kept) >= FLUSH_POSTINGS:
                yield flush()
    if kept:
        yield flush()


def _lighter(postings: np.ndarray, many: float) -> np.ndarray:
    """Postings with one that says HOT in place of those of any key that has ``many``."""
    key = postings >> np.uint64(64 - KEY_BITS)
    keys, at, count = np.unique(key, return_inverse=True, return_counts=True)
    hot = count >= many
    if not hot.any():
        return postings
    return np.concatenate([postings[~hot[at]], keys[hot] << np.uint64(64 - KEY_BITS) | np.uint64(HOT)])


def _shared(table: pa.Table) -> pa.Table:
    """Of one fragment: (tag, token, documents) of shingles that several documents have."""
    packed = np.unique(np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("postings")]))
    key, tag = packed >> np.uint64(64 - KEY_BITS), packed & np.uint64(TAGS)
    _, at, count = np.unique(key, return_inverse=True, return_counts=True)
    hot = np.zeros(len(count), bool)
    hot[at[tag == HOT]] = True
    keep = (count[at] > 1) & ~hot[at] | (tag == HOT)
    token = (np.int64(table.column("fragment")[0].as_py()) << KEY_BITS) + key[keep].astype(np.int64)
    return pa.table({"tag": tag[keep].astype(np.int64), "token": token, "documents": count[at][keep].astype(np.int32)})


def _bitmap(tokens: DataFrame) -> np.ndarray:
    """The bits that ``tokens`` (token) set, in words of 64: two megabytes for any number of rows."""
    bit = F.col("token").bitwiseAND(HOT_BITS - 1)
    words = tokens.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(token & 63 AS INT))")).alias("bits")).toArrow()
    bitmap = np.zeros(HOT_BITS // 64, np.int64)
    bitmap[words.column("at").to_numpy()] = words.column("bits").to_numpy()
    return bitmap


def _marked(bitmap: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Whether each token's bit is set, which it may also be by another token."""
    return (bitmap[(token & (HOT_BITS - 1)) >> 6] >> (token & 63)) & 1 == 1


def _documents(batches: Iterator[pa.RecordBatch], n: int, percent: int, bits: int, hot: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per document: set size and id; and what its prefix has of the hot shingles."""
    shift = np.uint64(SHINGLE_BITS - KEY_BITS - bits)
    for batch in batches:
        out = []
        for chunk in tb.chunks(batch.column("text")):
            row, shingle, sizes = shingle_sets(chunk, n)
            token = (shingle >> shift).astype(np.int64)
            new = np.ones(len(token), bool)
            new[1:] = (token[1:] != token[:-1]) | (row[1:] != row[:-1])
            is_hot = _marked(hot, token) & new
            calm = np.bincount(row[new & ~is_hot], minlength=len(sizes))
            left = np.where(sizes > 0, _prefix(sizes, percent) - calm, 0)
            of, at = row[is_hot], token[is_hot]
            rank = np.arange(len(of)) - np.searchsorted(of, of)
            of, at = of[rank < left[of]], at[rank < left[of]]
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(sizes) + 1)), pa.int32()), pa.array(at, pa.int64()))
            ids = set_ids(row, shingle, sizes)
            out.append(pa.record_batch({"doc_id": batch.column("doc_id").slice(chunk.first, len(sizes)), "n_shingles": sizes.astype(np.int64), "set_id": ids.view(np.int64), "tag": (ids % np.uint64(TAGS)).astype(np.int64), "calm": calm.astype(np.int64), "hot": lists}))
        yield from out


def _sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in tb.chunks(batch.column("text")):
            row, shingle, sizes = shingle_sets(chunk, n)
            parts = np.split(shingle, np.cumsum(sizes)[:-1])
            yield pa.record_batch({"set_id": set_ids(row, shingle, sizes).view(np.int64), "shingles": pa.array([x.tobytes() for x in parts], pa.binary())})


def _links(table: pa.Table, percent: int, width: int = 4096) -> pa.Table:
    """Links that join each document of a block to the first of those it is connected with.

    Overlaps are counted over ``width`` shingles of the global order at a time and summed.
    """
    ids, first = np.unique(table.column("set_id").to_numpy(), return_index=True)
    sets = [np.frombuffer(table.column("shingles")[int(i)].as_buffer(), np.uint64) for i in first]
    sizes, m = np.array([len(s) for s in sets]), len(sets)
    shingle, owner = np.concatenate(sets), np.repeat(np.arange(m), sizes)
    _, at, count = np.unique(shingle, return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1
    common = count[at] > 1
    owner, at = owner[common], column[at[common]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    overlap = np.zeros((m, m), np.float32)
    for low in range(0, int(at[-1]) + 1 if len(at) else 0, width):
        a, b = np.searchsorted(at, (low, low + width))
        part = np.zeros((m, width), np.float32)
        part[owner[a:b], at[a:b] - low] = 1
        overlap += part @ part.T
    overlap = overlap.astype(np.int64)
    linked = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
    np.fill_diagonal(linked, True)
    label = np.arange(m)
    while True:
        lower = np.where(linked, label[None, :], m).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    other = label != np.arange(m)
    return pa.table({"a": ids[other], "b": ids[label[other]]})


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for every end of a link (a, b): the smallest node that links lead to.

    Each round takes the smallest root among neighbours, then follows roots one step, which
    shortens long chains quickly.  Every round is kept on shared storage.
    """
    both = staged(spark, links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), "links")
    labels = staged(spark, both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("root").alias("near"))
        lower = labels.join(near, labels.node == near.a).select("node", F.col("root").alias("was"), F.least("root", "near").alias("root"))
        lower = staged(spark, lower, "labels")
        up = lower.select(F.col("node").alias("root"), F.col("root").alias("above"))
        jumped = staged(spark, lower.join(up, "root").select("node", F.least("root", "above").alias("root"), (F.col("was") != F.least("root", "above")).alias("changed")), "labels")
        changed = jumped.where("changed").limit(1).count()
        labels = jumped.select("node", "root")
        if not changed:
            return labels


def _first_blocks(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each document in one block of its group, and the group's leader in all of them."""
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    at = F.explode(F.when(F.col("set_id") == F.col("leader"), every).otherwise(F.array(own)))
    return members.join(sized(blocks), "leader").select("set_id", "first_id", "leader", at.alias("i")).withColumn("j", F.col("i"))


def still_apart(spark: SparkSession, members: DataFrame, labels: DataFrame, block: int) -> DataFrame:
    """Pairs of blocks (leader, i, j) with their documents in which a link may still be missing.

    ``members`` (leader, set_id, first_id) are groups, ``labels`` (node, root) what is connected
    so far.  Those connected with most of their group needn't meet each other again: the others
    fill a group's first blocks, and only these meet all blocks.
    """
    rooted = members.join(labels, F.col("set_id") == F.col("node"), "left").select("leader", "set_id", "first_id", F.coalesce("root", "set_id").alias("root"))
    rooted = staged(spark, rooted, "rooted-groups")
    most = rooted.groupBy("leader", "root").agg(F.count("*").alias("n")).groupBy("leader").agg(F.max(F.struct("n", "root")).alias("most"), F.sum("n").alias("n")).where("n > most.n")
    cut = lambda n: F.ceil(n / block).cast("int")
    most = staged(spark, most.select("leader", F.col("most.root").alias("most"), cut(F.col("n") - F.col("most.n")).alias("apart"), cut(F.col("most.n")).alias("joined")), "groups-apart")
    within = lambda n: F.pmod(F.xxhash64("set_id"), F.col(n)).cast("int")
    joined = F.col("root") == F.col("most")
    own = F.when(joined, F.col("apart") + within("joined")).otherwise(within("apart"))
    others = F.sequence(F.lit(0), F.when(joined, F.col("apart")).otherwise(F.col("apart") + F.col("joined")) - 1)
    placed = rooted.join(sized(most), "leader").select("set_id", "first_id", "leader", own.alias("own"), F.explode(others).alias("other"))
    return placed.select("set_id", "first_id", "leader", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 5, percent: int = 80, block: int = 64) -> DataFrame:
    """Per row of ``docs`` (doc_id, text; other columns are ignored): ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest doc_id that links lead to.

    Two documents link if their sets of lower-cased ``shingle_words``-word shingles have a
    Jaccard similarity of ``percent`` or more; a shorter text is one shingle.  Texts without
    words and null texts have no shingle and link with nothing.  A row without doc_id has no
    component.  Repeated rows each get a row.  ``block`` is how many documents of a large
    group are compared at a time.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Fragments grow in number with the text, not in size; few texts still use all tasks.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // FRAGMENT_TEXT))
    bits = min(SHINGLE_BITS - KEY_BITS, max(1, (parts - 1).bit_length()))
    postings = docs.select("text").mapInArrow(lambda it: _postings(it, shingle_words, bits), "fragment int, postings binary")
    shared = staged(spark, postings.groupBy("fragment").applyInArrow(_shared, "tag long, token long, documents int"), "shared-shingles")
    # A shingle is hot if at least a 64th of some task's documents have it.  One that only shares
    # a hot one's bit counts as both hot and rare, which can add candidates but lose none.
    hot = _bitmap(shared.where(F.col("tag") == HOT))
    found = staged(spark, docs.mapInArrow(
        lambda it: _documents(it, shingle_words, percent, bits, hot),
        "doc_id long, n_shingles long, set_id long, tag long, calm long, hot array<long>",
    ), "shingle-sets")
    with_id = found.where("doc_id IS NOT NULL AND n_shingles > 0")
    sets = with_id.groupBy("set_id").agg(F.min("doc_id").alias("first_id"), *(F.first(c).alias(c) for c in ("n_shingles", "tag", "calm", "hot")))
    sets = staged(spark, sets, "distinct-sets")

    rare = shared.where(F.col("tag") != HOT).groupBy("tag").agg(F.sort_array(F.collect_list(F.struct("documents", "token"))).alias("tokens"))
    n = F.col("n_shingles")
    # Without a rare shared shingle there is no list, and the size of null depends on the ANSI mode.
    listed = F.coalesce(F.col("tokens.token"), F.array().cast("array<long>"))
    reach = n - F.ceil(n * percent / 100) + 1 - (F.col("calm") - F.size(listed))
    prefixes = sets.join(rare, "tag", "left").select(
        "set_id", "first_id",
        F.concat("hot", F.slice(listed, 1, F.greatest(reach, F.lit(0)).cast("int"))).alias("tokens"),
    )
    prefixes = staged(spark, prefixes.select("set_id", "first_id", F.explode("tokens").alias("token")), "prefixes")
    leaders = staged(spark, prefixes.groupBy("token").agg(F.min("set_id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n"), "leaders")
    members = staged(spark, prefixes.join(leaders, "token").select("leader", "set_id", "first_id").distinct(), "members")
    blocks = members.groupBy("leader").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    blocks = staged(spark, blocks, "blocks")

    def compared(placed: DataFrame, candidates: DataFrame) -> DataFrame:
        wanted = staged(spark, candidates.select(F.col("first_id").alias("doc_id")).distinct(), "candidates")
        texts = docs.join(sized(wanted), "doc_id", "left_semi").select("text").mapInArrow(lambda it: _sets(it, shingle_words), "set_id long, shingles binary")
        return placed.drop("first_id").join(texts, "set_id").groupBy("leader", "i", "j").applyInArrow(lambda t: _links(t, percent), "a long, b long")

    links = staged(spark, compared(_first_blocks(members, blocks), members), "links")
    labels = components(spark, links)
    large = blocks.where("blocks > 1").select("leader")
    apart = staged(spark, still_apart(spark, members.join(sized(large), "leader"), labels, block), "blocks-apart")
    more = staged(spark, compared(apart, apart), "more-links")
    if more.limit(1).count():
        labels = components(spark, links.union(more))

    rooted = sets.select("set_id", "first_id").join(labels, F.col("set_id") == F.col("node"), "left").select("set_id", "first_id", F.coalesce("root", "set_id").alias("root"))
    rooted = staged(spark, rooted, "rooted")
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = staged(spark, rooted.join(lowest, "root").select("set_id", "component_id"), "components")
    return found.join(named, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def without_near_duplicates(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """``docs``, all columns kept, with one document of each near-duplicate group: that with the
    smallest doc_id.

    Of rows with the same doc_id and text one stays; if any text of a doc_id repeats another
    document, all rows of that doc_id go.  Rows without doc_id stay.
    """
    found = near_duplicates(spark, docs, **options)
    extra = staged(spark, found.where("component_id != doc_id").select("doc_id").distinct(), "near-copies")
    left = docs.join(sized(extra), "doc_id", "left_anti").select(docs.columns)
    repeated = staged(spark, docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if not repeated.limit(1).count():
        return left
    once = left.join(sized(repeated), "doc_id", "left_anti").select(docs.columns)
    return once.union(left.join(sized(repeated), "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))
