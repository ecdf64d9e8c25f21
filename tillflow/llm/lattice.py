"""SentencePiece encoding and decoding, with the encoding lattice built from DataFrame operations.

Each distinct word is segmented once using built-in Spark functions: its substrings are joined to
the piece table, the resulting edges are grouped by word, and a fold computes the Viterbi path. Each
text's token ids are then assembled from the segmented words.
"""

import math
import secrets
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    exists,
    explode,
    flatten,
    greatest,
    length,
    lit,
    make_valid_utf8,
    posexplode_outer,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tillflow.functions.json import with_pushdown_barrier
from tillflow.llm.files import creating, open_input_file
from tillflow.llm.piece_model import PieceModel
from tillflow.llm.ragged import Ragged
from tillflow.llm.tasks import (
    Columns,
    split_batch,
    map_batches,
    map_partitions,
    ship_package,
    materialize,
)
from tillflow.llm.words import collect_common_words, lookup_word_indices, word_counts
from tillflow.operators.joins import lookup_join
from tillflow.operators.rows import hash_repartition
from tillflow.session import shuffle_partitions
from tillflow.storage.folder import Folder
from tillflow.storage.scratch import scratch_path

MAX_LATTICE_WORD_LENGTH = 1024

_CHARS_PER_TASK = 200_000


def segment(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add a column of piece ``ids``. Values of ``word`` must be distinct and non-empty.

    Out-of-vocabulary characters fall back to byte pieces, or to the unknown piece if the model has
    none. The broadcast piece table is the size of the model's vocabulary. Spark arrays are
    immutable, which makes the fold quadratic, so the rare words longer than
    ``MAX_LATTICE_WORD_LENGTH`` characters are encoded by the SentencePiece library instead.
    """
    broadcast_model = words.sparkSession.sparkContext.broadcast(model)

    def encode_with_sentencepiece(batch: pa.RecordBatch) -> Columns:
        return batch.to_pydict() | {
            "ids": broadcast_model.value.ask_library(batch["word"].to_pylist())
        }

    is_long = length("word") > MAX_LATTICE_WORD_LENGTH
    long_words = map_batches(
        words.where(is_long),
        encode_with_sentencepiece,
        f"{words.schema.toDDL()}, ids array<int>",
    )
    return _segment_with_lattice(words.where(~is_long), model).union(long_words)


def encode(
    docs: DataFrame, model: PieceModel, n_common_words: int = 1 << 19
) -> DataFrame:
    """Replace the ``text`` column with its token ``ids``, overwriting any existing ``ids`` column.

    Null or empty text produces no ids. Texts are never shuffled: each batch is written to a small
    staging file of word indices. The ``n_common_words`` most frequent words are broadcast, and a
    join supplies the ids of the remaining words to the staging files that need them.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_model = sc.broadcast(model)
    counts = materialize(
        word_counts(docs, lambda texts: broadcast_model.value.words(texts))
    )
    lexicon = materialize(segment(counts, model))
    common_words = sc.broadcast(
        collect_common_words(lexicon, n_common_words).select(["word", "ids"])
    )

    passthrough_cols = [docs[f"`{name}`"] for name in docs.drop("text", "ids").columns]
    rows = docs.select(struct(*passthrough_cols).alias("others"), "text")
    staging_uri = Folder(docs.sparkSession, scratch_path(docs.sparkSession)).uri
    stage_batch = partial(
        _write_staging_file, staging_uri, broadcast_model, common_words
    )
    staging_files = materialize(
        map_batches(rows, stage_batch, "draft long, rare array<string>")
    )
    rare_words = staging_files.select(
        "draft", posexplode_outer("rare").alias("place", "word")
    )
    rare_ids = materialize(
        lookup_join(rare_words, lexicon, ["word"], "left").select(
            "draft", "place", "ids"
        )
    )
    rare_ids_agg = collect_list(struct("place", "ids")).alias("rare")
    rare_ids_by_file = (
        hash_repartition(rare_ids, "draft").groupBy("draft").agg(rare_ids_agg)
    )
    schema = f"{rows.select('others').schema.toDDL()}, ids array<int>"
    encoded = map_partitions(
        rare_ids_by_file,
        partial(_finalize_staging_files, staging_uri, broadcast_model, common_words),
        schema,
    )
    return encoded.select("others.*", "ids")


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, overwriting any existing column of that name.

    Null ids decode to an empty string, and invalid UTF-8 bytes to the replacement character.
    """
    ship_package(encoded.sparkSession)
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        chunks = split_batch(pa.record_batch({"ids": ids}))
        return pa.concat_arrays(
            [
                broadcast_model.value.spell(Ragged.of_lists(chunk["ids"]))
                for chunk in chunks
            ]
        )

    return encoded.withColumn("text", make_valid_utf8(decode_ids("ids").cast("string")))


def _segment_with_lattice(words: DataFrame, model: PieceModel) -> DataFrame:
    spark = words.sparkSession
    n_chars = words.agg(F.sum(length("word"))).first()[0] or 0
    n_partitions = max(shuffle_partitions(spark), math.ceil(n_chars / _CHARS_PER_TASK))
    start, end = col("start"), col("end")
    starts = sequence(greatest(end - max(map(len, model.ids)), lit(0)), end - 1)
    # Spark groups the edges with a sort-based aggregation, which is fast on presorted words.
    substrings = (
        words.repartition(n_partitions, "word")
        .sortWithinPartitions("word")
        .withColumn("end", explode(sequence(lit(1), length("word"))))
        .withColumn("start", explode(starts))
        .withColumn("piece", substring("word", start + 1, end - start))
    )
    joined = substrings.join(
        broadcast(spark.createDataFrame(model.table())), "piece", "left"
    )
    edge = struct(
        "end",
        "start",
        coalesce("score", lit(model.unknown_score)).alias("score"),
        coalesce(start + col("split"), lit(0)).alias("split"),
        *("id", "rank", "left", "right"),
    )
    lattices = (
        joined.where(col("id").isNotNull() | (end - start == 1))
        .withColumn("edge", with_pushdown_barrier(edge))
        .groupBy(*words.columns)
        .agg(sort_array(collect_list("edge")).alias("edges"))
    )

    def get_piece_ids(edge_index: Column) -> Column:
        path_edge = col("edges")[edge_index]
        fallback = _fallback_ids(substring("word", path_edge.end, 1), model)
        return when(path_edge.id.isNotNull(), array(path_edge.id)).otherwise(fallback)

    ids = flatten(transform(_viterbi_path(col("edges"), model.is_bpe), get_piece_ids))
    return lattices.select(*words.columns, ids.alias("ids"))


def _viterbi_path(edges: Column, is_bpe: bool) -> Column:
    """Return the edge indices on the Viterbi path. ``edges`` must be sorted by end, then start."""

    def find_best_path(lattice: Column) -> Column:
        def backtrack(last: Column) -> Column:
            """Follow backpointers: ``last[n]`` is the last edge of the best path over ``n`` characters."""
            return aggregate(
                reverse(F.slice(last, 2, size(last) - 2)),
                F.slice(last, -1, 1),
                lambda path, edge: when(
                    lattice.end[edge] == lattice.start[path[0]],
                    array_prepend(path, edge),
                ).otherwise(path),
            )

        edge_indices = sequence(lit(0), size(edges) - 1)
        if is_bpe:
            step = partial(_bpe_step, edges, lattice)
            return aggregate(edge_indices, array(lit(-1)), step, backtrack)
        initial_state = array(struct(lit(0.0).alias("score"), lit(-1).alias("edge")))
        step = partial(_unigram_step, lattice)
        return aggregate(
            edge_indices, initial_state, step, lambda best: backtrack(best.edge)
        )

    # Spark copies the accumulator at every step, so it holds only indices and scores. Binding the
    # edge fields to a lambda variable ensures they are extracted only once.
    edge_fields = ("start", "end", "split" if is_bpe else "score")
    return transform(
        array(struct(*(edges[name].alias(name) for name in edge_fields))),
        find_best_path,
    )[0]


def _unigram_step(lattice: Column, best: Column, edge: Column) -> Column:
    """Apply one unigram Viterbi step, tracking the best ``score`` and last ``edge`` per position."""
    end = lattice.end[edge]
    score = best[lattice.start[edge]].score + lattice.score[edge]
    candidate = struct(score.alias("score"), edge.alias("edge"))
    is_better = (size(best) == end) | (score > best[end].score)
    return when(is_better, array_append(F.slice(best, 1, end), candidate)).otherwise(
        best
    )


def _bpe_step(edges: Column, lattice: Column, last: Column, edge: Column) -> Column:
    """Apply one BPE step. No scores are needed because a path is either invalid or optimal.

    A path is the BPE segmentation if and only if no merge across the boundary of two adjacent
    pieces takes priority over the merges that would prevent it. Exactly one path per position is
    valid, so the single-character edge, which comes last, needs no check.
    """
    boundary = lattice.start[edge]
    prev_edge = last[boundary]

    def is_conflicting_merge(merge: Column) -> Column:
        rank = edges[merge].rank
        return (
            (lattice.split[merge] == boundary)
            & (lattice.start[merge] >= lattice.start[prev_edge])
            & (rank < edges[prev_edge].right[boundary - lattice.start[merge] - 1])
            & (rank <= edges[edge].left[lattice.end[merge] - boundary - 1])
        )

    has_conflict = (
        (lattice.split[edge] > 0)
        & (boundary > 0)
        & exists(sequence(prev_edge + 1, edge), is_conflicting_merge)
    )
    is_first = size(last) == lattice.end[edge]
    return when(is_first & ~has_conflict, array_append(last, edge)).otherwise(last)


def _fallback_ids(character: Column, model: PieceModel) -> Column:
    if not model.byte_ids:
        return array(lit(model.unknown_id))
    byte_ids = split(
        lit(",".join(str(piece_id) for _, piece_id in sorted(model.byte_ids.items()))),
        ",",
    )
    hex_bytes = regexp_extract_all(F.hex(character), lit(".."), 0)
    return transform(
        hex_bytes, lambda byte: byte_ids[conv(byte, 16, 10).cast("int")].cast("int")
    )


def _write_staging_file(
    folder: str, model: Broadcast, head: Broadcast, batch: pa.RecordBatch
) -> Columns:
    """Write a batch's word indices to a staging file and return the file id and its rare words.

    Common words are indexed by their rank in ``head``, followed by the rare words. Low indices are
    frequent, so storing each byte plane in its own column compresses well. Each task attempt
    generates a new file id, so a file always matches the rare word list returned with it.
    """
    codes, vocabulary = model.value.words(batch["text"])
    word_indices = lookup_word_indices(vocabulary, head.value["word"])
    is_rare = word_indices < 0
    word_indices[is_rare] = len(head.value) + np.arange(np.count_nonzero(is_rare))
    byte_planes = (
        word_indices.astype("<u4")[codes.values].view(np.uint8).reshape(-1, 4).T
    )
    columns = [
        batch["others"],
        *(codes.holding(plane).to_binary() for plane in byte_planes),
    ]
    staged_batch = pa.record_batch(columns, ["others", *"0123"])
    file_id = secrets.randbits(63)
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with creating(folder, f"{file_id}.arrows") as file:
        with pa.ipc.new_stream(file, staged_batch.schema, options=options) as stream:
            stream.write(staged_batch)
    rare_words = vocabulary.filter(is_rare)
    return {
        "draft": [file_id],
        "rare": pa.ListArray.from_arrays([0, len(rare_words)], rare_words),
    }


def _finalize_staging_files(
    folder: str, model: Broadcast, head: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    common_ids = Ragged.of_lists(head.value["ids"])
    for row in (batch[i : i + 1] for batch in batches for i in range(batch.num_rows)):
        with open_input_file(f"{folder}/{row['draft'][0]}.arrows") as file:
            passthrough, *byte_planes = (
                pa.ipc.open_stream(file).read_next_batch().columns
            )
        byte_planes = [Ragged.of_binary(plane) for plane in byte_planes]
        word_indices = (
            np.column_stack([plane.values for plane in byte_planes]).view("<u4").ravel()
        )
        rare_ids = Ragged.of_lists(row["rare"].flatten().sort(by="place").field("ids"))
        ids = (
            byte_planes[0]
            .holding(word_indices)
            .expand(Ragged.stacked([common_ids, rare_ids]))
        )
        yield {
            "others": passthrough,
            "ids": _fuse_unknowns(ids, model.value.unknown_id).to_lists(),
        }


def _fuse_unknowns(ids: Ragged, unknown_id: int) -> Ragged:
    """Collapse consecutive unknown ids within each row into a single unknown piece."""
    is_unknown = ids.values == unknown_id
    follows_unknown = np.append(False, is_unknown)
    follows_unknown[ids.offsets] = False
    return ids.where(~(is_unknown & follows_unknown[:-1]))
