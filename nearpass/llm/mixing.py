"""Temperature mixing of sources, realised as budgeted block permutations.

A source with the token share p gets a weight in proportion to p ** exponent: 1 keeps the natural mixture and
0 makes all sources equal. The exponent is found by bisection. A source's budget is then spent in epochs. Its
documents are dealt into blocks, each epoch visits the blocks in a new pseudo-random order, and the last epoch
ends with the document that uses the budget up.

All that is planned on token counts. The plan has one row per source, so applying it shuffles no text unless
the sources are too many to broadcast.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from nearpass.llm.columns import (
    left_join_lookup,
    text_or_empty,
    with_results,
    with_temp_column,
)
from nearpass.operators.lookups import prepare_lookup
from nearpass.operators.ordered import order_within_groups
from nearpass.operators.rows import named
from nearpass.sources.scratch import checkpoint_with_metrics, materialize_to_parquet

_WORD = r"[^\x20\x09-\x0D]+"
_HALVINGS_PER_JOB = 8
_BISECTION_JOBS = 4


@dataclass(frozen=True)
class MixingTarget:
    """The mixture is flattened until it reaches ``entropy``, or until a source would exceed ``max_epochs``.

    ``entropy`` is a share of that of equal weights; a mixture that already has it stays as it is. The budget is
    ``budget_share`` times the corpus's tokens; at 1, documents are left out or repeated only as the weights require.
    """

    entropy: float = 0.98
    max_epochs: float = 2.0
    budget_share: float = 1.0
    block_documents: int = 256
    seed: int = 0

    def __post_init__(self):
        if not (
            0 <= self.entropy <= 1
            and 0 < self.budget_share <= self.max_epochs
            and self.block_documents > 0
        ):
            raise ValueError(
                "need 0 <= entropy <= 1, 0 < budget_share <= max_epochs and a positive block size"
            )


class MixturePlan(NamedTuple):
    """``sources`` has each ``source`` with its ``tokens``, ``weight``, ``budget`` and where its last epoch stops."""

    exponent: float
    sources: DataFrame


def mix_sources(
    documents: DataFrame, target: MixingTarget = MixingTarget()
) -> DataFrame:
    """One row per use of a document: its columns, ``n_tokens``, ``weight``, ``epoch``, ``block`` and ``position``.

    Tokens are the words between ASCII white space. Sorting by ``position``, from 0 to 1, gives the training
    order, in which whole blocks of all sources are interleaved. No document is cut, however long, so a source
    may exceed its budget by less than its last one. Null is a source like any other. Null and empty texts cost
    nothing and go with their blocks, but a source without any tokens has no weight and no rows. Rows with the same
    id, which may be null, and the same text are taken or left together. An empty table gives no rows.
    """
    planned, plan = left_join_lookup(
        documents, plan_mixture(documents, target).sources, source=col("source")
    )
    drawn, lot = with_temp_column(
        planned.filter(plan["budget"] > 0), _document_shuffle_key(target)
    )
    block = pmod(lot, plan["blocks"])
    place = array(_block_sort_key(target, plan["epochs"], block), block, lot)
    uses = plan["epochs"] + ((plan["remainder"] > 0) & (place <= plan["stop"])).cast(
        "int"
    )
    counted, tokens = with_temp_column(drawn.filter(uses > 0), _token_count())
    repeated, epoch = with_temp_column(counted, explode(sequence(lit(0), uses - 1)))

    def progress(epochs: Column, turn: Column) -> Column:
        return epochs + turn / 2.0**63

    end = progress(
        plan["epochs"], when(plan["remainder"] > 0, plan["stop"][0]).otherwise(0)
    )
    position = try_divide(progress(epoch, _block_sort_key(target, epoch, block)), end)
    return with_results(
        repeated,
        documents,
        n_tokens=tokens,
        weight=plan["weight"],
        epoch=epoch,
        block=block,
        position=position,
    )


def plan_mixture(
    documents: DataFrame, target: MixingTarget = MixingTarget()
) -> MixturePlan:
    """Count the tokens of all documents, and settle the exponent and each source's weight and budget."""
    sizes, _ = materialize_to_parquet(
        documents.select(
            "source", *named(lot=_document_shuffle_key(target), tokens=_token_count())
        )
    )
    totals = sizes.groupBy("source").agg(
        *named(tokens=F.sum("tokens"), blocks=ceil(count("*") / target.block_documents))
    )
    sources, measured = checkpoint_with_metrics(
        totals.filter(col("tokens") > 0), tokens=F.sum("tokens")
    )
    corpus_tokens = measured["tokens"] or 1
    share = col("tokens") / corpus_tokens
    exponent, scale = (
        _bisect_exponent(sources.select(share.alias("share")), target)
        if measured["tokens"]
        else (1.0, 1.0)
    )

    weight = F.pow(share, exponent) / scale
    budget = F.round(weight * (target.budget_share * corpus_tokens)).cast("long")
    budgeted = sources.withColumns({"weight": weight, "budget": budget}).withColumns(
        {
            "epochs": expr("budget div tokens").cast("int"),
            "remainder": col("budget") % col("tokens"),
        }
    )
    stopped, stop = left_join_lookup(
        budgeted,
        _find_budget_cutoffs(sizes, prepare_lookup(budgeted), target),
        source=col("source"),
    )
    return MixturePlan(
        exponent, prepare_lookup(with_results(stopped, budgeted, stop=stop["stop"]))
    )


def _bisect_exponent(shares: DataFrame, target: MixingTarget) -> tuple[float, float]:
    """The least exponent up to 1 that flattens no further than the target asks, and the sum of the powers there.

    Entropy and repetition both fall as the exponent grows. One job evaluates every midpoint that the next few
    halvings could ask for, so the sources are never collected.
    """
    steps, low, width = 2**_HALVINGS_PER_JOB, 0.0, 1.0
    for _ in range(_BISECTION_JOBS):
        width /= steps
        trials = shares.withColumn("step", explode(sequence(lit(1), lit(steps))))
        power = F.pow("share", low + width * col("step"))
        scale = F.sum(power)
        entropy = log(scale) - F.sum(power * log(power)) / scale
        epochs = target.budget_share * F.max(power / col("share")) / scale
        too_flat = (entropy > target.entropy * log(count("*")) + math.ulp(64)) | (
            epochs > target.max_epochs
        )
        tried = {
            row.step: row
            for row in trials.groupBy("step")
            .agg(*named(too_flat=too_flat, scale=scale))
            .collect()
        }
        below, above = 0, steps
        while above - below > 1:
            middle = (below + above) // 2
            below, above = (
                (middle, above) if tried[middle].too_flat else (below, middle)
            )
        low += width * below
        if tried[above].too_flat:
            break
    return low + width, tried[above].scale


def _find_budget_cutoffs(
    sizes: DataFrame, sources: DataFrame, target: MixingTarget
) -> DataFrame:
    """Per source, the turn, block and lot of the document with which its last epoch uses the budget up."""
    joined, source = left_join_lookup(sizes, sources, source=col("source"))
    block = pmod("lot", source["blocks"])
    dealt = joined.filter(source.isNotNull()).select(
        *sizes.columns,
        *named(
            block=block,
            turn=_block_sort_key(target, source["epochs"], block),
            remainder=source["remainder"],
        )
    )
    blocks = dealt.groupBy("source", "turn", "block", "remainder").agg(
        F.sum("tokens").alias("tokens")
    )
    visited = (
        order_within_groups(blocks, ["source"], ["turn", "block"])
        .running_sum(spent=col("tokens"))
        .rows
    )
    left = col("remainder") - (col("spent") - col("tokens"))
    last_blocks = visited.filter((left > 0) & (left <= col("tokens"))).select(
        "source", "block", left.alias("left")
    )

    joined, last = left_join_lookup(
        dealt, prepare_lookup(last_blocks), source=col("source"), block=col("block")
    )
    lots = joined.filter(last.isNotNull()).groupBy(
        "source", "turn", "block", "lot", last["left"].alias("left")
    )
    spent = F.sum(F.sum("tokens")).over(Window.partitionBy("source").orderBy("lot"))
    used_up = lots.agg(spent.alias("spent")).filter(col("spent") >= col("left"))
    return used_up.groupBy("source").agg(
        F.min(array("turn", "block", "lot")).alias("stop")
    )


def _token_count() -> Column:
    return regexp_count(text_or_empty(), lit(_WORD)).cast("long")


def _document_shuffle_key(target: MixingTarget) -> Column:
    """A document's pseudo-random number, which picks its block and its place there."""
    return xxhash64(lit(target.seed), "doc_id", text_or_empty())


def _block_sort_key(target: MixingTarget, epoch: Column, block: Column) -> Column:
    """A block's sort key, below 2**63, in the permutation of one epoch of its source."""
    return shiftrightunsigned(xxhash64(lit(target.seed), "source", epoch, block), 1)
