"""Temperature mixing: reweighting the sources of a corpus and drawing a token budget from them.

A source with token share p gets a weight in proportion to p ** exponent. Lowering the exponent
from 1 evens out the weights, which raises their entropy and repeats the small sources more often;
bisection finds where the first of the two targets is reached.

Each source's documents are then hashed into blocks. Every epoch walks the blocks in a new random
order, until the source's quota is used up. Sums run over blocks and windows within one block, so
the size of a source doesn't matter. Everything is DataFrame expressions.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    nvl,
    pmod,
    regexp_count,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from reelmart.operators.joins import lookup_join
from reelmart.operators.numbering import with_running_total
from reelmart.sources.scratch import spill

# One job evaluates every midpoint that this many halvings could ask for.
BISECTION_STEPS_PER_JOB = 6
BISECTION_JOBS = 4
DEFAULT_ENTROPY_GAP_FRACTION = 0.75
ADDED_COLUMNS = ("n_tokens", "epoch", "position", "weight", "exponent")


@dataclass(frozen=True)
class MixtureConfig:
    """The targets of a mix.

    `target_entropy` is in bits; by default it lies three quarters of the way from the entropy of
    the natural shares to that of equal ones. No source is read more than `max_epochs` times, even
    if that misses the entropy or leaves part of `budget` unused. The budget is in tokens, and by
    default as many as the corpus has.
    """

    target_entropy: float | None = None
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 1 << 14
    seed: int = 0

    def __post_init__(self):
        if self.max_epochs <= 0 or self.block_tokens < 1 or (self.budget or 0) < 0:
            raise ValueError(
                "Epochs and block size must be positive, and the budget not negative"
            )


def estimate_token_count() -> Column:
    """A token count that needs no tokenizer: the words of `text`, and one for its end."""
    return nvl(regexp_count("text", lit(r"\S+")), lit(0)).cast("long") + 1


def compute_source_weights(
    totals: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Stored rows of one source each, with positive `tokens`, plus exponent, weight and quota."""
    sources, all_tokens = totals.agg(count("*"), nvl(F.sum("tokens"), lit(0))).first()
    budget = all_tokens if mixture.budget is None else mixture.budget
    exponent, norm = (
        _bisect_exponent(totals, budget, mixture) if sources else (1.0, 1.0)
    )
    weight = F.pow("tokens", exponent) / norm
    quota = least(F.round(weight * budget), floor(col("tokens") * mixture.max_epochs))
    return totals.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota.cast("long")}
    )


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Each row once for every time that it is drawn, with `ADDED_COLUMNS`, which replace namesakes.

    Rows need `doc_id` and `source`; `tokens` defaults to `word_tokens`. `position` runs from 0 to
    1 in every source, so sorting by it interleaves the sources at their weights. A row is drawn if
    its middle lies within the quota, so a source misses its quota by at most half a document.

    A null source is a source. Null and empty texts count one token, as does any count below one.
    Repeated rows and ids are separate documents, and an empty table gives an empty mix.
    """
    drawn = _sample_documents(
        docs, mixture, estimate_token_count() if tokens is None else tokens
    )
    own = [name for name in docs.columns if name.lower() not in ADDED_COLUMNS]
    return drawn.select(*(col("row")[name].alias(name) for name in own), *ADDED_COLUMNS)


def resample(docs: DataFrame, mixture: MixtureConfig = MixtureConfig()) -> DataFrame:
    """The rows of `mix_sources` with just the columns that they came with."""
    return _sample_documents(docs, mixture, estimate_token_count()).select("row.*")


def _sample_documents(
    docs: DataFrame, mixture: MixtureConfig, tokens: Column
) -> DataFrame:
    rows = docs.select(
        struct("*").alias("row"),
        to_json(array("source")).alias("origin"),
        greatest(tokens.cast("long"), lit(1)).alias("n_tokens"),
    )
    content = xxhash64("row.text") if "text" in docs.columns else col("n_tokens")
    rows = rows.withColumn("lot", xxhash64(lit(mixture.seed), "row.doc_id", content))
    sizes = spill(rows.drop("row"))
    totals = spill(sizes.groupBy("origin").agg(F.sum("n_tokens").alias("tokens")))
    sources = spill(compute_source_weights(totals, mixture))

    def in_blocks(table: DataFrame) -> DataFrame:
        blocks = ceil(col("tokens") / mixture.block_tokens)
        return lookup_join(table, sources, ["origin"]).withColumn(
            "block", pmod("lot", blocks)
        )

    visits = spill(_compute_block_visits(in_blocks(sizes), mixture.seed))
    in_block = Window.partitionBy("origin", "block").orderBy("lot")
    so_far = F.sum("n_tokens").over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    placed = in_blocks(rows).join(visits, ["origin", "block"])
    placed = placed.withColumn("middle", so_far - col("n_tokens") / 2)
    drawn = placed.select("*", inline("visits")).filter("start + middle < quota")
    return drawn.withColumn("position", expr("(start + middle) / quota"))


def _compute_block_visits(rows: DataFrame, seed: int) -> DataFrame:
    """(origin, block, visits): each epoch that reaches a block, with the tokens read before it."""
    blocks = rows.filter("quota > 0").groupBy("origin", "block", "tokens", "quota")
    epochs = explode(sequence(lit(0), expr("int((quota - 1) div tokens)")))
    walked = blocks.agg(F.sum("n_tokens").alias("size")).withColumn("epoch", epochs)
    walked = walked.withColumn("turn", xxhash64(lit(seed), "origin", "epoch", "block"))
    summed = with_running_total(
        walked, ["origin", "epoch", "turn", "block"], "size", "end"
    )
    summed = spill(summed.withColumn("start", expr("end - size")))
    firsts = spill(summed.groupBy("origin").agg(F.min("start").alias("first")))
    reached = lookup_join(summed, firsts, ["origin"]).withColumn(
        "start", expr("start - first")
    )
    visits = collect_list(struct("epoch", "start")).alias("visits")
    return reached.filter("start < quota").groupBy("origin", "block").agg(visits)


def _bisect_exponent(
    totals: DataFrame, budget: int, mixture: MixtureConfig
) -> tuple[float, float]:
    """The least exponent that overshoots neither target (else 1), and its normalising sum."""
    low = 0.0
    high = 1.0
    target = mixture.target_entropy
    steps = 2**BISECTION_STEPS_PER_JOB
    for _ in range(BISECTION_JOBS):
        trials = _evaluate_exponents(totals, low, high, steps)
        if target is None:
            natural = trials[-1].entropy
            even = trials[0].entropy
            target = natural + DEFAULT_ENTROPY_GAP_FRACTION * (even - natural)
        below, above = -1, steps
        while above - below > 1:
            trial = trials[middle := (below + above) // 2]
            if (
                trial.entropy > target
                or trial.epochs_per_token * budget > mixture.max_epochs
            ):
                below = middle
            else:
                above = middle
        if above == 0:
            break
        low = trials[below].exponent
        high = trials[above].exponent
    return trials[above].exponent, trials[above].norm


def _evaluate_exponents(
    totals: DataFrame, low: float, high: float, steps: int
) -> list[Row]:
    """The entropy and the worst repetition at evenly spaced exponents, in one aggregation."""
    trials = totals.select(
        "tokens", explode(sequence(lit(0), lit(steps))).alias("step")
    )
    trials = trials.withColumn("exponent", low + col("step") * ((high - low) / steps))
    mass = F.pow("tokens", "exponent")
    norm = F.sum(mass)
    summary = trials.groupBy("exponent").agg(
        norm.alias("norm"),
        ((log(norm) - F.sum(mass * log(mass)) / norm) / math.log(2)).alias("entropy"),
        (F.max(mass / col("tokens")) / norm).alias("epochs_per_token"),
    )
    return sorted(summary.collect())
