"""Near-duplicate documents by min-max hashing.

Two documents are linked when their sets of word shingles overlap by at least ``threshold``
(intersection over union); documents that links connect form one group.

1. Each document's set is hashed under ``PERMUTATIONS`` permutations, and both the smallest and
   the largest value of each are kept: two values for one evaluation. They are cut into bands
   of ``ROWS`` values, each from another permutation. Two sets at similarity 0.75 miss each other in all
   bands with a probability below 1 in 100,000.
2. Documents with equal sets collapse to their smallest id, so copies cost nothing further.
3. Documents that share a band value are candidates. Each shared value links its members to
   its smallest one (never all pairs), and the connected sets of candidates are found.
4. Within such a set, links are confirmed on the full shingle sets. Sets of many documents are
   cut into blocks, and each pair of blocks is one piece of work, so that no task holds more than
   two blocks. A piece returns a spanning forest of its links, not all of them.
5. The components of the confirmed links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.common import stored
from tessera.llm import words as w
from tessera.llm.graphs import components
from tessera.llm.selection import IdList
from tessera.llm.workers import tidy

PERMUTATIONS, ROWS = 64, 4
BANDS = 2 * PERMUTATIONS // ROWS
#: Documents and shingles of one block at most (a longer single document has its own block).
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 128, 1 << 18

_FACTORS = w.mix(np.arange(101, 101 + PERMUTATIONS, dtype=np.uint64)) | np.uint64(1)


def shingle_set(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of n words; of the whole sequence if it is shorter."""
    if not len(hashes):
        return hashes
    return np.unique(w.ngrams(hashes, min(n, len(hashes))))


def _chunk_sets(texts: w.Texts, n: int) -> Iterator[np.ndarray]:
    words = w.split(texts)
    for lo, hi in zip(words.per_text[:-1], words.per_text[1:]):
        yield shingle_set(words.hashes[lo:hi], n)


def min_max_bands(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of the set's smallest and largest values under each permutation."""
    values = np.empty(2 * PERMUTATIONS, np.uint64)
    for i, factor in enumerate(_FACTORS):
        moved = shingles * factor
        # In small sets the minimum and maximum of a permutation depend on each other, so they go to different bands.
        values[i], values[PERMUTATIONS + (i + 1) % PERMUTATIONS] = moved.min(), moved.max()
    rows = values.reshape(ROWS, BANDS)
    return w.mix((rows * _FACTORS[:ROWS, None]).sum(0, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def signatures(documents: DataFrame, n: int, id_col: str, text_col: str) -> DataFrame:
    """id, n_shingles, digest_a, digest_b (equal for equal sets), bands."""

    def sign(batches):
        for batch in batches:
            sizes, digests, bands = [], [], []
            for shingles in (s for texts in w.chunks(batch.column(1)) for s in _chunk_sets(texts, n)):
                sizes.append(len(shingles))
                digests.append((shingles.sum(dtype=np.uint64), w.mix(shingles).sum(dtype=np.uint64)))
                bands.append(min_max_bands(shingles) if len(shingles) else np.zeros(0, np.uint64))
            digests = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
            lengths = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            flat = np.concatenate(bands).view(np.int64) if bands else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                 pa.ListArray.from_arrays(pa.array(lengths), pa.array(flat))],
                ["id", "n_shingles", "digest_a", "digest_b", "bands"])

    return documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        tidy(sign), "id bigint, n_shingles bigint, digest_a bigint, digest_b bigint, bands array<bigint>")


def forest(sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Links that connect every group among ``sets``: a visited set is compared with all that no link has reached yet."""
    size = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    # Dense numbers for the shingles turn each comparison into a look-up.
    flat = np.unique(flat, return_inverse=True)[1]
    ends = np.cumsum(size)
    seen = np.zeros(int(flat.max()) + 1, bool)
    waiting = np.arange(len(sets))
    links, queue = [], []
    while len(waiting):
        if queue:
            at = queue.pop()
        else:
            at, waiting = int(waiting[0]), waiting[1:]
            if not len(waiting):
                break
        own = flat[ends[at] - size[at]:ends[at]]
        near = waiting[np.minimum(size[waiting], size[at]) >= threshold * np.maximum(size[waiting], size[at]) - 1e-9]
        if not len(near):
            continue
        seen[own] = True
        first = np.cumsum(size[near]) - size[near]
        place = np.arange(int(size[near].sum())) + np.repeat(ends[near] - size[near] - first, size[near])
        common = np.add.reduceat(seen[flat[place]].astype(np.int64), first)
        seen[own] = False
        hit = near[common >= threshold * (size[at] + size[near] - common) - 1e-9]
        links += [(at, int(x)) for x in hit]
        queue += hit.tolist()
        waiting = np.setdiff1d(waiting, hit, assume_unique=True)
    return links


def _confirmed(documents: DataFrame, members: DataFrame, n: int, threshold: float) -> DataFrame:
    """Edges a, b that connect the groups inside each set of candidates; members: id, n_shingles, component."""
    weight = F.greatest(F.lit(1.0 / BLOCK_DOCUMENTS), F.col("n_shingles") / F.lit(float(BLOCK_SHINGLES)))
    blocks = members.groupBy("component").agg(F.ceil(F.sum(weight)).cast("int").alias("blocks"))
    placed = (members.join(blocks, "component")
              .select("id", "component", "blocks", F.expr("cast(pmod(xxhash64(id), blocks) as int)").alias("block")))

    listed = IdList(members.select("id"), max(8, documents.rdd.getNumPartitions()))

    def to_sets(batches):
        # The ids are looked up in the same worker that makes the sets, and only the texts of listed ones are kept.
        for batch in batches:
            ids = batch.column(0)
            batch = batch.filter(pa.array(listed.has(ids.fill_null(0).to_numpy()) & ids.is_valid().to_numpy(False)))
            ids = batch.column(0)
            for texts in w.chunks(batch.column(1)):
                sets = [s.tobytes() for s in _chunk_sets(texts, n)]
                yield pa.RecordBatch.from_arrays([ids[:len(texts)], pa.array(sets, pa.binary())], ["id", "shingles"])
                ids = ids[len(texts):]

    sets = documents.mapInArrow(tidy(to_sets), "id bigint, shingles binary").join(placed, "id")
    # A document meets each other block of its component in one piece of work, and its own block in all of them.
    pieces = sets.select("id", "shingles", "component", F.explode(F.expr(
        "transform(filter(sequence(0, blocks - 1), x -> blocks = 1 or x != block),"
        " x -> struct(least(x, block) as lo, greatest(x, block) as hi))")).alias("p"))
    pieces = pieces.select(F.xxhash64("component", "p.lo", "p.hi").alias("piece"), "id", "shingles")

    def link(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        links = forest([np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]], threshold)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return pieces.groupBy("piece").applyInArrow(link, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    n: int = 5, threshold: float = 0.75) -> DataFrame:
    """Group near-duplicate documents: id, n_shingles, component_id, kept; one row per document.

    ``component_id`` is the smallest id that links reach, the document's own included; ``kept``
    marks that one. Words are runs without ASCII white space, with A-Z in lower case. A text of
    fewer than n words has its whole sequence as its only shingle. Null and wordless texts have
    an empty set and are linked with nothing. Ids are unique and not null.
    """
    docs = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = stored(signatures(documents, n, id_col, text_col), "signatures")
    full = signed.where("n_shingles > 0")
    digest = ["digest_a", "digest_b", "n_shingles"]
    first = full.groupBy(*digest).agg(F.min("id").alias("id"), F.min_by("bands", "id").alias("bands"))
    first = stored(first, "distinct-sets")
    values = first.select("id", F.explode("bands").alias("value"))
    shared = values.groupBy("value").agg(F.min("id").alias("b"), F.max("id").alias("top")).where("b < top")
    near = components(values.join(shared, "value").select(F.col("id").alias("a"), "b"))
    members = stored(near.withColumnRenamed("node", "id").join(first.select("id", "n_shingles"), "id"), "candidates")
    groups = components(_confirmed(docs, members, n, threshold))
    of_set = first.select(*digest, F.col("id").alias("node")).join(groups, "node", "left").select(
        *digest, F.coalesce("component", "node").alias("component_id"))
    out = signed.select("id", *digest).join(of_set, digest, "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.col(id_col) == F.col("component_id"))
