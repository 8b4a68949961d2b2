"""Segmenting words with a relational lattice: substrings joined to pieces, grouped by word, folded by Viterbi.

The forward fold takes a word's edges by their end and accepts each that beats the best edge so far into that position.
The backward fold follows those best edges from the end of the word.

For a unigram model, better means a higher sum of weights. The scores of a merge (BPE) model are only an order, and
adding them up would give ids that no model trained with this tokenizer has seen. There an edge beats the best so far if
merging would absorb that one into it, which gives exactly the ids of the merges.

Higher-order functions are interpreted, so an edge is packed into one number, whose order is the order of the fold.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.piece_model import PieceModel

MAX_WORD_CHARS = 255

# The lowest bit and the width of each field of an edge. A character without a piece has the id 0.
_EDGE_BIT_FIELDS = {
    "stop": (54, 8),
    "rank": (34, 20),
    "span": (27, 7),
    "id": (7, 20),
    "rest": (0, 7),
}
_PREFIX_CHARS = 3


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the ``ids`` of each distinct, non-empty ``word``. Nothing is shuffled if the words are partitioned by it."""
    # Both tables are as large as the model file, whatever the corpus.
    pieces, heads = (
        F.broadcast(words.sparkSession.createDataFrame(table))
        for table in (model.pieces, _longest_piece_by_prefix(model))
    )
    pieces = pieces.withColumns(
        {
            "id": F.col("id") + 1,
            "rest": F.expr("if(split = 0, 0, length(piece) - split)"),
        }
    )
    # Grouping by a rising number first lets the aggregate's sort find the edges already in order.
    numbered = words.selectExpr(
        "monotonically_increasing_id() AS number", "*", "length(word) AS chars"
    )
    starts = numbered.selectExpr(
        "*", "posexplode(sequence(chars, 1)) AS (start, remaining)"
    )
    headed = starts.withColumn(
        "head", F.expr(f"substring(word, start + 1, {_PREFIX_CHARS})")
    ).join(heads, "head", "left")
    reach = f"least(coalesce(longest, {_PREFIX_CHARS - 1}), remaining)"
    spans = headed.selectExpr("*", f"explode(sequence(1, {reach})) AS span")
    found = spans.withColumn("piece", F.expr("substring(word, start + 1, span)")).join(
        pieces, "piece", "left"
    )
    edges = found.filter("id IS NOT NULL OR span = 1").withColumn(
        "stop", F.expr("start + span")
    )
    edge = " | ".join(
        f"shiftleft(bigint(coalesce({name}, 0)), {shift})"
        for name, (shift, _) in _EDGE_BIT_FIELDS.items()
    )
    listed = (
        edge
        if model.merges
        else f"struct({edge} AS edge, coalesce(weight, 0D) AS weight)"
    )
    lattices = edges.groupBy("number", *words.columns).agg(
        F.expr(f"sort_array(collect_list({listed})) AS edges")
    )
    forward = _bpe_forward_sql() if model.merges else _viterbi_forward_sql()
    return lattices.selectExpr(
        *words.columns, f"{_ids(_backtrack_sql(forward), model.first_byte_id)} AS ids"
    )


def _longest_piece_by_prefix(model: PieceModel) -> pa.Table:
    """The ``longest`` piece that begins with each ``head``. No longer substring needs to be looked up."""
    longest = defaultdict(int)
    for piece in model.pieces["piece"].to_pylist():
        longest[piece[:_PREFIX_CHARS]] = max(longest[piece[:_PREFIX_CHARS]], len(piece))
    return pa.table(
        {"head": list(longest), "longest": pa.array(longest.values(), pa.int32())}
    )


def _edge_field_sql(edge: str, name: str) -> str:
    shift, bits = _EDGE_BIT_FIELDS[name]
    shifted = f"shiftright({edge}, {shift})" if shift else edge
    return shifted if name == "stop" else f"({shifted} & {(1 << bits) - 1})"


def _edge_start_sql(edge: str) -> str:
    return f"({_edge_field_sql(edge, 'stop')} - {_edge_field_sql(edge, 'span')})"


def _bpe_forward_sql() -> str:
    """The accepted edges, latest first.

    A piece is made of a first part and its last ``rest`` characters. It is accepted if those are the best edge so far,
    and if the first part was the best edge into its own end at the time that the piece's rank came up.
    """
    rest = _edge_field_sql("edge", "rest")
    span = _edge_field_sql("edge", "span")
    at_that_time = f"(edge - shiftleft({rest}, {_EDGE_BIT_FIELDS['stop'][0]})) | {(1 << _EDGE_BIT_FIELDS['rank'][0]) - 1}"
    first_part = f"transform(array_repeat({at_that_time}, 1), latest -> filter(best, old -> old <= latest)[0])[0]"
    absorbs = f"{rest} = {_edge_field_sql('best[0]', 'span')} AND {_edge_field_sql(first_part, 'span')} + {rest} = {span}"
    step = f"if({rest} = 0 OR ({absorbs}), array_prepend(best, edge), best)"
    return f"aggregate(edges, CAST(array() AS array<long>), (best, edge) -> {step})"


def _viterbi_forward_sql() -> str:
    """The best edge into each position, latest first."""
    stop = f"int({_edge_field_sql('next.edge', 'stop')})"
    score = f"best[{_edge_start_sql('next.edge')}].score + next.weight"
    extended = (
        f"concat(slice(best, 1, {stop}), array(struct(next.edge, {score} AS score)))"
    )
    step = f"if(size(best) = {stop} OR {score} > best[{stop}].score, {extended}, best)"
    origin = "array(struct(0L AS edge, 0D AS score))"
    return f"aggregate(edges, {origin}, (best, next) -> {step}, best -> reverse(slice(best.edge, 2, size(best))))"


def _backtrack_sql(accepted: str) -> str:
    step = f"if(size(path) = 0 OR {_edge_field_sql('edge', 'stop')} = {_edge_start_sql('path[0]')}, array_prepend(path, edge), path)"
    return (
        f"aggregate({accepted}, CAST(array() AS array<long>), (path, edge) -> {step})"
    )


def _ids(path: str, first_byte_id: int) -> str:
    digits = f"regexp_extract_all(hex(substring(word, int({_edge_field_sql('edge', 'stop')}), 1)), '..', 0)"
    spelled = f"transform({digits}, byte -> {first_byte_id} + int(conv(byte, 16, 10)))"
    piece = _edge_field_sql("edge", "id")
    return f"flatten(transform({path}, edge -> if({piece} = 0, {spelled}, array(int({piece}) - 1))))"
