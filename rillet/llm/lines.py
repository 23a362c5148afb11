"""Line deduplication by an exact set-similarity join.

A line is the set of its words.  Words are ordered by rarity, and two lines that are similar enough
must share a word among the first few of each (the prefix filter).  Lines that meet on such a word are
compared only if their lengths and the word's places leave room for the overlap that is needed (length
and positional filters) and their parity maps differ in few bits.  A parity map flips one of 64 bits per
word, so it cannot differ in more bits than the sets differ in words.  The whole sets decide.

Lines with equal sets are one class, so a line that a third of all documents hold is joined once.  The
join runs in two steps.  First every class meets the most copied class of each of its prefix words.
Only classes that found no earlier match there go on to meet all others.  That settles large families
of variants without forming their pairs, and loses nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.frames import stored, whole_text

BINS = 1 << 14
# So many line numbers, of eight bytes each, may be broadcast.
SENT_LINES = 1_000_000
# More lines than any text can hold.
LINES = 1 << 31


def _words(line: Column) -> Column:
    """Hashes of the distinct words of a line."""
    return F.array_distinct(F.transform(F.array_remove(_parts(line), ""), lambda w: F.xxhash64(w)))


def _parts(text: Column) -> Column:
    return F.split(text, r"\s+")


def _doc(line: str) -> Column:
    return F.expr(f"CAST({line} DIV {LINES} AS BIGINT)")


def _line_no(line: str) -> Column:
    return F.expr(f"CAST({line} % {LINES} AS INT)")


def _bin(word: Column) -> Column:
    return word.bitwiseAND(F.lit(BINS - 1)).cast("int")


def _rarity(texts: DataFrame) -> Column:
    """An array giving each of BINS word bins its place in the order of frequency, in the upper 16 bits.

    Any fixed order keeps the join exact; this one puts the frequent words last.  The table has a fixed
    size, whatever the vocabulary.
    """
    words = texts.select(F.explode(_parts(F.col("body"))).alias("word")).where("word <> ''")
    counts = words.groupBy(_bin(F.xxhash64("word")).alias("bin")).count()
    order = {row["bin"]: place for place, row in enumerate(counts.orderBy("count", "bin").collect())}
    return F.split(F.lit(",".join(str(order.get(i, 0) << 48) for i in range(BINS))), ",").cast("array<long>")


def _room(percent: int) -> Column:
    """Whether lines a and b, which share a word at places a_at and b_at, can still be similar enough."""
    need = F.ceil(F.lit(percent) * (F.col("a_size") + F.col("b_size")) / (100 + percent))
    rest = F.least(F.col("a_size") - F.col("a_at"), F.col("b_size") - F.col("b_at"))
    differing = F.bit_count(F.col("a_parity").bitwiseXOR(F.col("b_parity")))
    return ((rest >= need) & (F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * percent)
            & (differing <= F.col("a_size") + F.col("b_size") - 2 * need))


def _named(classes: DataFrame, side: str) -> DataFrame:
    return classes.select("word", *(F.col(c).alias(f"{side}_{c}") for c in ("line", "size", "parity", "at")))


def _matched(lines: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Lines `a_line` whose whole set is similar enough to that of an earlier line `b_line`."""
    pairs = stored(pairs.select("a_line", "b_line").distinct(), "line-pairs")
    needed = stored(pairs.select(F.explode(F.array("a_line", "b_line")).alias("line")).distinct()
                    .groupBy(_doc("line").alias("doc")).agg(F.collect_list("line").alias("lines")), "lines-needed")
    # Few line numbers go to the texts; otherwise both are shuffled.
    few = (needed.agg(F.sum(F.size("lines"))).first()[0] or 0) <= SENT_LINES
    bodies = lines.join(F.broadcast(needed) if few else needed.hint("shuffle_hash"), "doc").select(
        F.split("body", "\n").alias("texts"), "lines").select(F.explode("lines").alias("line"), "texts")
    sets = stored(bodies.select("line", _words(F.get("texts", _line_no("line"))).alias("words")), "line-sets")
    both = (pairs.join(sets.toDF("a_line", "a"), "a_line").join(sets.toDF("b_line", "b"), "b_line"))
    common = F.size(F.array_intersect("a", "b"))
    return both.where(common * 100 >= (F.size("a") + F.size("b") - common) * percent).select("a_line").distinct()


def repeated_lines(docs: DataFrame, percent: int = 90, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the lines whose words are at least `percent` the same as those of an earlier line.

    Earlier means in a document with a smaller id, or further up in the same one; lines are judged on the
    input, by the Jaccard similarity of their word sets.  Returns one row per input row: doc_id, n_lines,
    n_removed and removed (the sorted numbers of those lines, from 0).  Null texts count as one empty
    line.  Lines without words and rows without an id are never removed.  Rows repeating an id must hold
    the same text.  Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), whole_text(text).alias("body"))
    least, most = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    least = least or 0
    # One number for each line, in their order, is much cheaper to compare and shuffle than two.
    number = "long" if (most or 0) - least < LINES else "decimal(38,0)"
    known = rows.where("doc_id IS NOT NULL").select((F.col("doc_id").cast(number) - F.lit(least)).alias("doc"), "body")
    lines = (known.select("doc", F.posexplode(F.split("body", "\n")).alias("line_no", "body"))
             # Blank lines are told by their text: a filter on the words would work them out a second time.
             .where(F.btrim("body", F.lit(" \t\v\f\r")) != "")
             .select((F.col("doc") * F.lit(LINES) + F.col("line_no")).cast(number).alias("line"), _words(F.col("body")).alias("words")))
    rank = _rarity(known)
    # A word's place in the order and 48 bits of its hash in one number that is never null, so that
    # sorting is cheap.
    ordered = F.sort_array(F.transform("words", lambda w: F.coalesce(F.get(rank, _bin(w)), F.lit(0).cast("long"))
                                       .bitwiseOR(w.bitwiseAND(F.lit((1 << 48) - 1)))))
    parity = F.aggregate("words", F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(w, 20).bitwiseAND(F.lit(63)).cast("int"))))
    size = F.size("words")
    first = F.slice("ordered", 1, size - F.ceil(size * percent / 100).cast("int") + 1)
    sets = stored(lines.withColumn("ordered", ordered).select(
        "line", size.alias("size"), parity.alias("parity"), first.alias("first"), F.xxhash64("ordered").alias("print")), "line-prints")
    # The print has 64 bits, and the parity map tells the few sets apart that might share one.
    alike = ["print", "parity", "size", "first"]
    classes = stored(sets.groupBy(*alike).agg(F.min("line").alias("line"), F.count("*").alias("copies")), "line-classes")
    entries = classes.select("line", "size", "parity", "copies", F.posexplode("first").alias("at", "word"))
    met = entries.groupBy("word").agg(F.count("*").alias("n"), F.max(F.struct(
        "copies", (-F.col("line")).alias("early"), "line", "size", "parity", "at")).alias("most")).where("n > 1")
    heads = _named(met.select("word", "most.*"), "b")
    earlier = F.col("b_line") < F.col("a_line")
    quick = _matched(known, _named(entries, "a").join(heads, "word").where(earlier & _room(percent)), percent)
    left = _named(entries, "a").join(quick, "a_line", "left_anti").join(met.select("word"), "word")
    slow = _matched(known, left.join(_named(entries, "b"), "word").where(earlier & _room(percent)), percent)
    similar = quick.unionByName(slow).select(F.col("a_line").alias("head"))
    verdicts = classes.join(similar, classes["line"] == similar["head"], "left").where("copies > 1 OR head IS NOT NULL")
    verdicts = verdicts.select("print", "parity", F.col("line").alias("head"), F.col("head").isNotNull().alias("all"))
    removed = (sets.select("line", "print", "parity").join(verdicts, ["print", "parity"]).where(F.col("all") | (F.col("line") > F.col("head")))
               .groupBy((_doc("line") + F.lit(least)).alias("doc_id")).agg(F.array_sort(F.collect_set(_line_no("line"))).alias("removed")))
    breaks = F.octet_length("body") - F.octet_length(F.replace("body", F.lit("\n"), F.lit("")))
    counts = rows.select("doc_id", (breaks + 1).alias("n_lines"))
    gone = F.coalesce("removed", F.array().cast("array<int>"))
    return counts.join(removed, "doc_id", "left").select(
        "doc_id", "n_lines", F.size(gone).alias("n_removed"), gone.alias("removed"))


def without_lines(docs: DataFrame, found: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text) with the lines that `repeated_lines` found taken out."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.split(whole_text(text), "\n").alias("texts"))
    kept = F.filter("texts", lambda line, i: ~F.array_contains(F.coalesce("removed", F.array().cast("array<int>")), i))
    return rows.join(found.select("doc_id", "removed"), "doc_id", "left").select(
        "doc_id", F.array_join(kept, "\n").alias("text"))
