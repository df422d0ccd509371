"""An exact self-join of documents on the Jaccard similarity of their word shingles.

This is a T-occurrence search: a match must appear in enough of a document's posting lists.

1. Compute the length of each shingle's posting list across the corpus. Drop single-document lists
   and merge identical lists into one weighted list. No task has to hold an entire list.
2. Deduplicate identical shingle sets, using the lowest document id as the representative.
3. Apply prefix filtering: two similar sets must share one of their rarest lists (their prefix).
   Sets are co-located by prefix list in shards of bounded size, and only probe shards that share
   a prefix list.
4. Within a shard, DivideSkip heap-merges the short lists and binary-searches the long ones.

Shingles are identified by 64-bit hashes and sets by 128-bit hashes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simledger.llm import arrays
from simledger.llm.components import find_connected_components
from simledger.llm.divide_skip import InvertedIndex
from simledger.llm.documents import select_texts_with_id
from simledger.llm.exchange import KeyExchange, ChunkState
from simledger.llm.tasks import Batches, map_batches
from simledger.llm.words import WHITESPACE_TABLE, Words
from simledger.primitives.lookup import lookup_join
from simledger.primitives.rows import shuffle_partitions, union_by_name
from simledger.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 75
SHARD_POSTINGS = 65_536

# Fixed overhead that each set adds to its shard's load, measured in postings.
_SET_OVERHEAD = 64


class JaccardJoin:
    """Find links between documents: pairs with Jaccard similarity of at least ``min_percent``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle; a null or blank text has no shingles and no links.
    Rows with a null id are ignored, and duplicate rows count as one document. Different texts with
    the same id are compared and reported separately, and that id may connect their components.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        min_percent: int = MIN_PERCENT,
        shard_postings: int = SHARD_POSTINGS,
    ):
        if not 0 < min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")
        self._percent = min_percent
        self._shard_postings = shard_postings
        self._documents = materialize(
            _PostingListExchange(shingle_words, min_percent).run(
                select_texts_with_id(documents)
            )
        )
        self._sets = materialize(
            self._documents.filter("n_rare > 0")
            .groupBy("digest", "size", "n_rare")
            .agg(
                F.min("doc_id").alias("id"),
                *(F.first(c).alias(c) for c in ("lists", "weights")),
            )
        )
        self._routes = self._sets.select(
            "digest",
            "id",
            (F.size("lists") + _SET_OVERHEAD).alias("load"),
            F.explode(F.slice("lists", 1, F.col("n_rare"))).alias("list"),
        )
        self._shards = self._sharded(self._routes, min_sets=2)

    def members(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and its set's ``representative``."""
        return self._labelled(self._sets.select("digest", "id"), "representative")

    def links(self) -> DataFrame:
        """Return all links between representatives: ids ``a`` < ``b``, ``n_shared``, ``n_union``.

        The output is roughly quadratic in the size of a near-duplicate cluster; ``components``
        avoids enumerating every link.
        """
        directory = _build_shard_directory(self._shards)
        tiles = (
            directory.toDF("guest", "list")
            .join(directory, "list")
            .filter("guest >= shard")
        )
        return self._search(self._shards, tiles, spanning=False)

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest connected id).

        Each shard is first compared with itself and with the first shard of each of its prefix
        lists, which connects a large near-duplicate cluster in linear time. Only sets outside a
        list's largest component are then compared with all of that list's shards, so no link that
        would merge two components is missed.
        """
        directory = _build_shard_directory(self._shards)
        list_stats = materialize(
            directory.groupBy("list").agg(
                F.min("shard").alias("first"), F.count("*").alias("n")
            )
        )
        tiles = lookup_join(directory, list_stats, ["list"]).select(
            F.col("shard").alias("guest"),
            F.explode(F.array("shard", "first")).alias("shard"),
        )
        roots = find_connected_components(
            self._search(self._shards, tiles, spanning=True)
        )
        unresolved_routes = self._strays(
            list_stats.filter("n > 2").select("list"), roots
        )
        if not unresolved_routes.isEmpty():
            probe_shards = self._sharded(unresolved_routes, min_sets=1).withColumn(
                "shard", F.xxhash64("shard")
            )
            tiles = (
                _build_shard_directory(probe_shards)
                .toDF("guest", "list")
                .join(directory, "list")
            )
            extra_links = self._search(
                self._shards.union(probe_shards), tiles, spanning=True
            )
            roots = find_connected_components(extra_links.select("a", "b").union(roots))
        sets_with_roots = self._sets.join(roots.toDF("id", "root"), "id", "left")
        labels = materialize(
            sets_with_roots.select("digest", F.coalesce("root", "id").alias("id"))
        )
        return self._labelled(labels, "component_id")

    def _labelled(self, labels: DataFrame, output_col: str) -> DataFrame:
        """Label each document with the ``id`` for its ``digest``, falling back to its own id."""
        documents = self._documents.selectExpr("doc_id", "size as n_shingles", "digest")
        return (
            lookup_join(documents, labels, ["digest"], "left")
            .select(
                "doc_id", "n_shingles", F.coalesce("id", "doc_id").alias(output_col)
            )
            .distinct()
        )

    def _strays(self, lists: DataFrame, roots: DataFrame) -> DataFrame:
        """Return the (set, list) routes in ``lists`` that are outside the list's largest component."""
        routes = materialize(
            lookup_join(self._routes, lists, ["list"], "semi")
            .join(roots.toDF("id", "root"), "id", "left")
            .withColumn("root", F.coalesce("root", "id"))
        )
        component_sizes = routes.groupBy("list", "root").count()
        largest = component_sizes.groupBy("list").agg(
            F.max(F.struct("count", "root")).alias("largest")
        )
        joined = lookup_join(routes, materialize(largest), ["list"])
        return materialize(joined.filter("root != largest.root"))

    def _sharded(self, routes: DataFrame, min_sets: int) -> DataFrame:
        """Shard sets by their highest-load prefix list, salting lists that exceed the shard size."""
        list_stats = routes.groupBy("list").agg(
            F.count("*").alias("n"), F.sum("load").alias("total")
        )
        list_stats = materialize(list_stats.filter(F.col("n") >= min_sets))
        assignments = (
            lookup_join(routes, list_stats, ["list"])
            .groupBy("digest")
            .agg(
                F.max(F.struct("total", "list")).alias("home"),
                F.collect_list("list").alias("on"),
            )
        )
        salt = F.pmod(
            F.xxhash64("digest"), F.ceil(F.col("home.total") / self._shard_postings)
        )
        set_struct = F.struct("id", "size", "lists", "weights")
        return materialize(
            self._sets.join(assignments, "digest")
            .groupBy(F.xxhash64("home.list", salt).alias("shard"))
            .agg(
                F.sort_array(F.collect_list(set_struct)).alias("sets"),
                F.array_distinct(F.flatten(F.collect_list("on"))).alias("on"),
                F.sum(F.size("lists") + _SET_OVERHEAD).alias("load"),
            )
        )

    def _search(self, shards: DataFrame, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Find the links in each tile, a pair of shards given by ``shard`` and ``guest``.

        A shard may appear in many tiles. It is shuffled and indexed once per batch of smaller
        probe shards, where each batch has about the load of one full shard.
        """
        pairs = materialize(_assign_probe_side(tiles, shards))
        n_batches = F.ceil(F.sum("load") / self._shard_postings).alias("n_parties")
        build_side = materialize(
            pairs.groupBy("shard").agg(n_batches, F.max("is_own").alias("is_own"))
        )
        cross_pairs = pairs.filter("not is_own")
        queries = shards.selectExpr("shard as guest", "sets as queries")
        probe_side = lookup_join(
            lookup_join(cross_pairs, build_side, ["shard"]),
            queries,
            ["guest"],
            traffic=cross_pairs,
        )
        probe_side = probe_side.select(
            "shard", F.pmod("guest", "n_parties").alias("party"), "queries"
        )
        batch_id = F.explode(F.sequence(F.lit(0), F.col("n_parties") - 1)).alias(
            "party"
        )
        build_side = build_side.join(shards, "shard").select(
            "shard", batch_id, "is_own", "sets"
        )
        search_inputs = (
            union_by_name([build_side, probe_side])
            .repartition(shuffle_partitions(tiles), "shard", "party")
            .groupBy("shard", "party")
            .agg(
                F.first("sets", ignorenulls=True).alias("sets"),
                F.collect_list("queries").alias("guests"),
                F.max(F.col("is_own") & (F.col("party") == 0)).alias("with_itself"),
            )
        )
        search = partial(_search_tiles, percent=self._percent, spanning=spanning)
        return map_batches(
            search_inputs, search, "a long, b long, n_shared long, n_union long"
        )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep only the row with the lowest id in each ``JaccardJoin`` component.

    Rows with the same id are deduplicated. Rows with a null id are all kept.
    """
    components = JaccardJoin(documents, **options).components()
    duplicate_ids = materialize(
        components.filter("doc_id != component_id").select("doc_id")
    )
    rows = documents.filter("doc_id is not null").select(
        "doc_id", F.struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
    )
    ranked = rows.join(duplicate_ids, "doc_id", "anti").withColumn(
        "position", row_number
    )
    return (
        ranked.filter("position = 1")
        .select("row.*")
        .union(documents.filter("doc_id is null"))
    )


def _build_shard_directory(shards: DataFrame) -> DataFrame:
    """Return one row for each ``shard`` and prefix ``list`` of its sets."""
    return shards.select("shard", F.explode("on").alias("list"))


def _assign_probe_side(tiles: DataFrame, shards: DataFrame) -> DataFrame:
    """Deduplicate tiles and make the smaller shard of each the probe side (``guest``).

    ``load`` is the probe shard's load, and ``is_own`` marks a shard paired with itself.
    """
    tiles = materialize(tiles.select("guest", "shard").distinct())
    shard_loads = shards.select("shard", F.struct("load", "shard"))
    with_loads = lookup_join(tiles, shard_loads.toDF("shard", "a"), ["shard"])
    with_loads = lookup_join(
        with_loads, shard_loads.toDF("guest", "b"), ["guest"], traffic=tiles
    )
    return with_loads.selectExpr(
        "least(a, b).shard as guest",
        "least(a, b).load as load",
        "greatest(a, b).shard as shard",
        "a = b as is_own",
    ).distinct()


def _search_tiles(batches: Batches, percent: int, spanning: bool) -> Iterator[dict]:
    column_names = ("a", "b", "n_shared", "n_union")
    links = []
    for batch in batches:
        for sets, probes, is_self_join in zip(
            batch["sets"], batch["guests"], batch["with_itself"]
        ):
            index = InvertedIndex(sets := sets.as_py())
            for queries in chain(
                [sets] * is_self_join.as_py(), (probe.as_py() for probe in probes)
            ):
                links += _find_tile_links(index, sets, queries, percent, spanning)
                if len(links) > SHARD_POSTINGS:
                    yield dict(zip(column_names, zip(*links)))
                    links = []
    if links:
        yield dict(zip(column_names, zip(*links)))


def _find_tile_links(
    index: InvertedIndex,
    sets: list[dict],
    queries: list[dict],
    percent: int,
    spanning: bool,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield a tile's links. If ``spanning``, skip sets already connected to the query."""
    is_self_join = sets == queries
    # Bitmasks over sets: the connected components, and the current query's remaining candidates.
    components, candidates = [], 0

    def next_candidate(start: int) -> int | None:
        remaining = candidates >> start
        return start + (remaining & -remaining).bit_length() - 1 if remaining else None

    for query_index, query in enumerate(queries):
        candidates = (1 << (query_index if is_self_join else len(sets))) - 1
        connected = 1 << query_index if is_self_join else 0
        for set_index, n_shared in index.search(query, percent, next_candidate):
            ids = sorted((query["id"], sets[set_index]["id"]))
            yield *ids, n_shared, query["size"] + sets[set_index]["size"] - n_shared
            if spanning:
                connected |= next(
                    (mask for mask in components if mask >> set_index & 1),
                    1 << set_index,
                )
                candidates &= ~connected
        if connected.bit_count() > 1:
            components = [
                connected,
                *(mask for mask in components if not mask & connected),
            ]


class _PostingListExchange(KeyExchange):
    """Find each document's shared posting lists, ordered rarest first.

    Any match must appear in one of the first ``n_rare`` lists (the prefix). Each chunk keeps its
    own part of every list and refers to it by a part id in its requests.
    """

    question = np.dtype([("key", "u8"), ("part", "u4"), ("length", "u4")])
    reply = np.dtype(
        [("part", "u4"), ("list", "i8"), ("length", "i8"), ("weight", "u4")]
    )
    result = "doc_id long, size long, digest binary, n_rare int, lists array<long>, weights array<int>"
    questions_per_byte = 1 / 6

    def __init__(self, shingle_words: int, percent: int):
        self.shingle_words = shingle_words
        self.percent = percent

    def ask(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, ChunkState]:
        keys, offsets = Words(chunk["text"], WHITESPACE_TABLE).shingles(
            self.shingle_words
        )
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        docs = arrays.offsets_to_segment_ids(offsets)[order]
        distinct = arrays.run_offsets(keys, docs)[:-1]
        keys, docs = keys[distinct], docs[distinct]
        digests = np.zeros((2, len(chunk)), np.uint64)
        np.add.at(digests[0], docs, keys)
        np.add.at(digests[1], docs, arrays.mix64(keys))

        # A single-document part uses the document's index as its id. Distinct multi-document parts
        # are numbered after those.
        runs = arrays.run_offsets(keys)
        starts, lengths = runs[:-1], np.diff(runs)
        part_ids = docs[starts]
        multi_doc = np.flatnonzero(lengths > 1)
        signatures = arrays.sum_segments(
            arrays.mix64(np.arange(len(chunk)))[docs], runs
        )[multi_doc]
        _, first_indices, inverse = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        part_ids[multi_doc] = len(chunk) + inverse
        first_indices = multi_doc[first_indices]
        state = {
            "ids": chunk["doc_id"].to_numpy(),
            "sizes": np.bincount(docs, minlength=len(chunk)),
            "digests": digests.T.ravel(),
            "part_docs": docs[
                arrays.concat_ranges(starts[first_indices], lengths[first_indices])
            ],
            "part_lengths": lengths[first_indices],
        }
        return (
            arrays.records(
                self.question, key=keys[starts], part=part_ids, length=lengths
            ),
            state,
        )

    def answer(
        self, requests: np.ndarray, chunk_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        runs = arrays.run_offsets(requests["key"])
        lengths = arrays.sum_segments(requests["length"], runs)
        shared = np.flatnonzero(lengths > 1)
        signatures = arrays.sum_segments(
            arrays.mix64(arrays.mix64(chunk_ids) + requests["part"]), runs
        )
        list_ids, first_indices, weights = np.unique(
            signatures[shared], return_index=True, return_counts=True
        )
        first_indices = shared[first_indices]
        n_parts = np.diff(runs)[first_indices]
        request_indices = arrays.concat_ranges(runs[first_indices], n_parts)
        responses = arrays.records(
            self.reply,
            part=requests["part"][request_indices],
            list=np.repeat(list_ids, n_parts),
            length=np.repeat(lengths[first_indices], n_parts),
            weight=np.repeat(weights, n_parts),
        )
        return responses, chunk_ids[request_indices]

    def conclude(self, state: ChunkState, responses: np.ndarray) -> dict:
        n_docs = len(state["ids"])
        # A list's shingles span many key ranges, so sum the partial weights from each range.
        responses = responses.take(
            np.lexsort((responses["part"], responses["list"], responses["length"]))
        )
        runs = arrays.run_offsets(responses["list"], responses["part"])
        weights = arrays.sum_segments(responses["weight"], runs)
        responses = responses.take(runs[:-1])

        part_docs = np.concatenate([np.arange(n_docs), state["part_docs"]])
        part_lengths = np.concatenate(
            [np.ones(n_docs, np.int64), state["part_lengths"]]
        )
        counts = part_lengths[responses["part"]]
        docs = part_docs[
            arrays.concat_ranges(
                arrays.counts_to_offsets(part_lengths)[responses["part"]], counts
            )
        ]
        order = np.argsort(docs, kind="stable")
        docs = docs[order]
        response_indices = np.repeat(np.arange(len(responses)), counts)[order]

        # A list is in the prefix if it could be the first one shared with a match, that is, if the
        # total weight from that list onward still meets the threshold.
        offsets = arrays.counts_to_offsets(np.bincount(docs, minlength=n_docs))
        cumulative_weights = arrays.counts_to_offsets(weights[response_indices])
        suffix_weights = cumulative_weights[offsets[docs + 1]] - cumulative_weights[:-1]
        n_rare = arrays.sum_segments(
            100 * suffix_weights >= self.percent * state["sizes"][docs], offsets
        )
        response_indices = response_indices[n_rare[docs] > 0]
        offsets = arrays.counts_to_offsets(np.diff(offsets) * (n_rare > 0))
        return {
            "doc_id": state["ids"],
            "size": state["sizes"],
            "digest": arrays.to_binary_array(
                state["digests"], 16 * np.arange(n_docs + 1)
            ),
            "n_rare": n_rare,
            "lists": arrays.to_list_array(responses["list"][response_indices], offsets),
            "weights": arrays.to_list_array(weights[response_indices], offsets),
        }
