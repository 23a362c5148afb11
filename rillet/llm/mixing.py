"""Mix sources to target weights by iterative proportional fitting.

Tokens are summed per cell (source, language, topic).  Each sweep scales the cells so that one
dimension after the other meets its target shares, until all do.  A document is then kept with its
cell's fitted share over its present share, scaled to the size of the mix; the expected token shares of
the kept documents are the fitted ones.  Cells that hold too little for that size are kept whole.  How
much they count for the size is bounded by their own tokens, so a stray document cannot shrink the mix.

All steps are DataFrame expressions.  The sums are partially aggregated, so a source with a third of
all documents costs no more than another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.frames import stored, whole_text

DIMENSIONS = ("source", "lang", "topic")
TEMPERS = {"source": 0.8, "lang": 0.9, "topic": 1.0}
SWEEPS, MOST_SWEEPS, CLOSE = 4, 40, 1e-4
UNMET = 0.01
TEMPERED_BUDGET = 0.8
BROADCAST_CELLS = 100_000


def word_count(text: Column) -> Column:
    """Number of words, taken as blanks and line breaks plus one."""
    return F.length(text) - F.length(F.translate(text, " \n\t", "")) + 1


def layout_topic(text: Column) -> Column:
    """A coarse topic by what the text looks like: tables, figures, notes, articles or books."""
    words = word_count(text)
    bars = F.length(text) - F.length(F.translate(text, "|", ""))
    digits = F.length(text) - F.length(F.translate(text, "0123456789", ""))
    return (F.when(bars * 5 > words, "tables").when(digits > words, "figures").when(words < 100, "notes")
            .when(words < 1500, "articles").otherwise("books"))


def tempered_targets(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares proportional to the present token sums raised to `power` (below 1: more even)."""
    sums = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("wish"))
    return sums.select(dimension, "wish")


def fitted_cells(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Cells with `share`, their fitted share of all tokens.

    `targets` holds per dimension a table of its values and their `wish`, in any unit; values without a
    wish get none of the mix.  Sweeps go on until every dimension is within CLOSE of its target.
    """
    for name, wishes in targets.items():
        cells = (cells.join(wishes.withColumnRenamed("wish", f"{name}_wish"), name, "left")
                 .fillna(0.0, [f"{name}_wish"]))
    cells = stored(cells.withColumn("share", F.col("tokens").cast("double")), "mix-cells")
    # A dimension's wishes are scaled to the values that the cells really hold.
    everything = Window.partitionBy(F.lit(1))
    for name in targets:
        first = F.row_number().over(Window.partitionBy(name).orderBy(*DIMENSIONS)) == 1
        cells = cells.withColumn("once", F.when(first, F.col(f"{name}_wish")).otherwise(0.0))
        cells = cells.withColumn(f"{name}_wish", F.col(f"{name}_wish") / F.sum("once").over(everything)).drop("once")
    swept = 0
    while True:
        for _ in range(SWEEPS):
            for name in targets:
                present = F.sum("share").over(Window.partitionBy(name))
                cells = cells.withColumn("share", F.when(present > 0, F.col("share") * F.col(f"{name}_wish") / present)
                                         .otherwise(0.0))
        cells, swept = stored(cells, "mix-cells"), swept + SWEEPS
        gaps = [F.max(F.abs(F.col(f"{name}_now") - F.col(f"{name}_wish"))) for name in targets]
        now = cells.withColumns({f"{name}_now": F.sum("share").over(Window.partitionBy(name)) for name in targets})
        if swept >= MOST_SWEEPS or (now.agg(F.greatest(*gaps, F.lit(0.0))).first()[0] or 0.0) < CLOSE:
            return cells


def whole_ratio(fitted: DataFrame, budget: float) -> float:
    """The ratio of `share` to `tokens` from which on a cell is kept whole.

    It is the least that leaves unmet, on average over the present tokens, UNMET of what their cells
    should give.  If that keeps less than `budget` of the tokens, it is lowered until they are kept.
    """
    ranked = Window.partitionBy(F.lit(1)).orderBy(F.desc("ratio"), *DIMENSIONS)
    everything = Window.partitionBy(F.lit(1))
    cells = fitted.where("share > 0").withColumn("ratio", F.col("share") / F.col("tokens")).select(
        "tokens", F.sum("tokens").over(everything).alias("total"), F.sum("tokens").over(ranked).alias("whole"),
        F.sum(F.col("tokens") / F.col("ratio")).over(ranked).alias("held"),
        F.sum("share").over(ranked.rowsBetween(0, Window.unboundedFollowing)).alias("rest"))
    # Both sums are piecewise linear in the ratio (or its inverse), so their bounds are a maximum over the cells.
    before = F.col("whole") - F.col("tokens")
    met, size = cells.agg(F.max((F.col("whole") - UNMET * F.col("total")) / F.col("held")),
                          F.max((budget * F.col("total") - before) / F.col("rest"))).first()
    if met is None:
        return 1.0
    return min(met, 1 / size) if size > 0 else met


def mix(docs: DataFrame, targets: dict[str, DataFrame] | None = None, doc_id: str = "doc_id", text: str = "text",
        source: str = "source", lang: str = "lang", topic: Column | None = None, seed: int = 0,
        budget: float | None = None) -> DataFrame:
    """Decide for every document whether it goes into the mix.

    Returns `doc` (the input row as a struct, so its column names cannot clash), source, lang, topic,
    tokens, probability and kept.  Without targets each dimension's present token sums are tempered by
    TEMPERS.  `budget` is the least part of the wanted cells' tokens to keep, also where the targets can
    then only be approached: TEMPERED_BUDGET without targets, else none.  Null sources and languages form a value of their own, the empty string; null texts count
    as empty and weigh one token.  The draw depends on the id and the seed only (on the text where the
    id is null), so a repeated run keeps the same documents.  An empty table gives an empty result.
    """
    body = whole_text(text)
    rows = docs.select(
        F.struct("*").alias("doc"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"),
        (layout_topic(body) if topic is None else F.coalesce(topic, F.lit(""))).alias("topic"),
        word_count(body).cast("long").alias("tokens"),
        F.when(F.col(doc_id).isNull(), F.xxhash64(body, F.lit(seed)))
        .otherwise(F.xxhash64(F.col(doc_id), F.lit(seed))).alias("draw"))
    cells = stored(rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "mix-sums")
    if budget is None:
        budget = 0.0 if targets else TEMPERED_BUDGET
    targets = targets or {name: tempered_targets(cells, name, power) for name, power in TEMPERS.items()}
    ratio = F.col("share") / F.col("tokens")
    fitted = fitted_cells(cells, targets)
    chances = fitted.select(*DIMENSIONS, F.least(ratio / F.lit(whole_ratio(fitted, budget)), F.lit(1.0)).alias("probability"))
    # Cells are few; beyond a bound the join shuffles instead, with the same result.
    if fitted.count() <= BROADCAST_CELLS:
        chances = F.broadcast(chances)
    uniform = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    return rows.join(chances, list(DIMENSIONS)).select(
        "doc", *DIMENSIONS, "tokens", "probability", (uniform < F.col("probability")).alias("kept"))
