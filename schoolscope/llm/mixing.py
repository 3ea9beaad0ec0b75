"""A training curriculum that mixes document sources to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schoolscope.llm.running import running_total
from schoolscope.session import checkpoint_root
from schoolscope.sources.tables import read_table

#: Characters that separate words, as a regular expression class body.
SPACE = r"\x20\x09-\x0D"
#: Words of the mix for each word of the corpus.
MIX_SHARE = 1.5
#: How often a source may be repeated at most.
MAX_REPEATS = 2
#: Weight of a source at the start and at the end of training; its overall
#: weight is the mean (5, 2 and 1).  Sources in code point order take these
#: schedules in turn: broad sources fade, rare ones grow.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))


def word_count(text: str | Column) -> Column:
    """Words of a text, separated by ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, schedules=SCHEDULES, share: float = MIX_SHARE,
                   repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that the mix takes from each source in all.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources
    share ``share`` times all words by weight.  No target exceeds ``repeats``
    times the source's size; what is over goes to the others by weight.  In
    the order in which sources reach that limit, each possible level (words
    per unit of weight) follows from the sources before it.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedules) + 1
    start, end = (F.array(*[F.lit(float(s[i])) for s in schedules]) for i in (0, 1))
    weighed = (sizes.withColumn("turn", turn)
               .withColumns({"start": F.element_at(start, F.col("turn")), "end": F.element_at(end, F.col("turn"))})
               .withColumn("weight", (F.col("start") + F.col("end")) / 2)
               .withColumn("most", (F.col("source_size") * repeats).cast("double")))
    full_at = F.col("most") / F.col("weight")
    every = Window.partitionBy()
    before = (Window.orderBy(full_at, F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    level = ((F.sum("source_size").over(every) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (weighed.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= full_at, F.col("level"))).over(every))
            .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
            .select("source", "source_size", "start", "end", "target"))


def training_position(taken_before: Column) -> Column:
    """When, from 0 to 1, a source's demand reaches ``taken_before`` words.

    The weight moves in a straight line from ``start`` to ``end``; its
    integral, scaled to the source's target, is the demand so far, and this is
    the inverse of that.
    """
    area = taken_before / F.col("target") * (F.col("start") + F.col("end")) / 2
    root = F.sqrt(F.greatest(F.lit(0.0), F.col("start") * F.col("start") + 2 * (F.col("end") - F.col("start")) * area))
    return F.when(taken_before <= 0, 0.0).otherwise(2 * area / (F.col("start") + root))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             repeats: int = MAX_REPEATS, keep_source: bool = False) -> DataFrame:
    """How many words the mix takes of each document, and when.

    Within its source, documents follow in an order set by their ids, and the
    source starts again when all were read.  ``passes`` holds one entry for
    each time that a document is read, with its ``position`` in training (0 to
    1) and ``words``; the document at which the source's demand ends gives
    only the words still asked for.  Returns the id, ``size``, ``source_size``,
    ``target``, ``taken`` and ``passes``.  A NULL source is a source of its
    own; texts without words are never read.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
                        *([_mark(text_col)] if keep_source else [])).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), repeats=repeats)
    targets = targets.withColumnRenamed("source", "of")
    order = [F.xxhash64("id"), F.col("id"), F.col("size"), *([F.col("mark")] if keep_source else [])]
    placed = (running_total(sized, ["source"], order, "size", "before")
              .join(targets, F.col("source").eqNullSafe(F.col("of"))))
    reads = []
    for k in range(repeats):
        begin = F.col("before") + k * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.floor("target") - begin))
        reads.append(F.struct(training_position(begin.cast("double")).alias("position"), words.alias("words")))
    return (placed.withColumn("passes", F.filter(F.array(*reads), lambda x: x["words"] > 0))
            .select(F.col("id").alias(id_col), *([F.col("source").alias(source_col), "mark"] if keep_source else []),
                    "size", "source_size", "target",
                    F.aggregate("passes", F.lit(0).cast("long"), lambda a, x: a + x["words"]).alias("taken"),
                    "passes"))


def _mark(text: str) -> Column:
    """A number for the text, which tells apart documents that share an id."""
    return F.xxhash64(text).alias("mark")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus in training order: one row for each time a document is read.

    All columns are kept, whatever their names, and texts stay whole: where a
    source's demand ends within a document, it is read to its end if more than
    half of it was asked for, else not at all.  Rows that repeat an id are
    told apart by source and text.
    """
    names = docs.columns
    plain = docs.toDF(*[f"c{k}" for k in range(len(names))])
    own, text, source = (plain.columns[names.index(c)] for c in (id_col, text_col, source_col))
    keys = [own, source, "mark"]
    plan = plan_mix(plain, own, text, source, keep_source=True).where(F.size("passes") > 0)
    plan = (plan.withColumn("number", F.row_number().over(Window.partitionBy(*keys).orderBy("passes")))
            .select(*[F.col(c).alias(f"of_{c}") for c in [*keys, "number"]], "size", "passes"))
    marked = (plain.withColumn("mark", _mark(text))
              .withColumn("number", F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64(*plain.columns)))))
    same = F.col("number") == F.col("of_number")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"of_{key}"))
    return (marked.join(plan, same).withColumn("pass", F.explode("passes"))
            .where(2 * F.col("pass.words") > F.col("size"))
            .orderBy("pass.position", own, "mark").select(*plain.columns).toDF(*names))


def plan_mix_job(spark: SparkSession, tables: str) -> DataFrame:
    """The words that the mix takes of every document, in training order."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text", "source"])
    first = F.element_at("passes.position", 1)
    return (plan_mix(docs).withColumn("position", F.when(F.size("passes") > 0, first))
            .select("doc_id", "size", "source_size", "target", "taken", "position")
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))
