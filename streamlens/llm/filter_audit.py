"""How document filters interact: what each removes in every order they can be applied in.

Every document gets a mask with one bit per filter it fails.  Documents with equal
masks are alike for the audit, so they are counted into cells first, at most 32 for
five filters.  A recursive query then extends each prefix of filters by every letter
that it doesn't hold yet, joins the cells, and carries the bits applied so far; each
level adds the figures of its step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
COPIES = "E"
STEP_FIGURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]

# Per part all orders of the filters, each with the figures of its steps.  A document in a
# cell goes at the first applied filter whose bit its mask holds.
ORDERS_SQL = """
WITH RECURSIVE orders (part, filter_order, applied, steps) AS (
  SELECT part, '', 0, CAST(array() AS {steps_type}) FROM {{cells}}
  UNION ALL
  SELECT o.part, concat(o.filter_order, f.letter), o.applied | f.bit,
         array_append(o.steps, aggregate(
           c.cells,
           named_struct('step', size(o.steps) + 1, 'letter', f.letter, 'kept', 0L, 'removed', 0L,
                        'redundant', 0L, 'unique_fails', 0L, 'good_lost', 0L, 'toxic_lost', 0L),
           (s, x) -> named_struct(
             'step', s.step, 'letter', s.letter,
             'kept', s.kept + IF(x.mask & (o.applied | f.bit) = 0, x.n, 0L),
             'removed', s.removed + IF(x.mask & o.applied = 0 AND x.mask & f.bit <> 0, x.n, 0L),
             'redundant', s.redundant + IF(x.mask & o.applied <> 0 AND x.mask & f.bit <> 0, x.n, 0L),
             'unique_fails', s.unique_fails + IF(x.mask = f.bit, x.n, 0L),
             'good_lost', s.good_lost + IF(x.mask & o.applied = 0 AND x.mask & f.bit <> 0, x.good, 0L),
             'toxic_lost', s.toxic_lost + IF(x.mask & o.applied = 0 AND x.mask & f.bit <> 0, x.toxic, 0L))))
  FROM orders o
  JOIN (SELECT * FROM VALUES {letters} AS v(letter, bit)) f ON o.applied & f.bit = 0
  JOIN {{cells}} c ON c.part = o.part
)
SELECT part, filter_order, inline(steps) FROM (SELECT * FROM orders LIMIT ALL)
WHERE length(filter_order) = {filters}
"""
STEPS_TYPE = ("array<struct<step: int, letter: string, kept: bigint, removed: bigint, redundant: bigint, "
              "unique_fails: bigint, good_lost: bigint, toxic_lost: bigint>>")


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions that are true for texts failing a filter: few words, few different
    words, many capitals, and symbols."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    return {"A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
            "D": text.rlike(r"[#$%&*|]")}


def count_cells(docs: DataFrame, labels: DataFrame, *, doc_id: str, text: str, part: str) -> DataFrame:
    """Per part and mask the documents (n), those of good quality and the toxic ones.

    The last bit marks texts equal to that of a smaller id anywhere in the table.
    Texts are compared by digest, and the smallest id of each digest is joined back by
    digest and id, so a text that very many documents share doesn't meet in one task.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    mask = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(text_filters(whole).values())), F.lit(0))
    marked = materialize(docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        mask.alias("mask"), F.unhex(F.sha2(whole, 256)).alias("digest")), "filter_masks")
    known = labels.groupBy("doc_id").agg(F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
                                         F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    first = marked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copy_bit = F.when(F.col("is_first") | F.col("doc_id").isNull(), 0).otherwise(1 << 4)
    return (marked.join(first, ["digest", "doc_id"], "left").join(known, "doc_id", "left")
            .groupBy("part", F.col("mask").bitwiseOR(copy_bit).alias("mask"))
            .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))


def order_steps(cells: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with the step's figures."""
    packed = materialize(cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")),
                         "filter_cells")
    letters = "ABCD" + COPIES
    query = ORDERS_SQL.format(steps_type=STEPS_TYPE, filters=len(letters),
                              letters=", ".join(f"('{letter}', {1 << i})" for i, letter in enumerate(letters)))
    return packed.sparkSession.sql(query, cells=packed)


def audit_filters(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                  part: str = "lang") -> DataFrame:
    """One row per part, order of the five filters and step, zeros included.

    Columns: part, filter_order, step, kept, removed, redundant (failing, but removed
    before), unique_fails (failing this filter alone), good_lost and toxic_lost (removed
    here and labelled so), and shapley: what the step's filter removes, summed over all
    orders.  A null text is empty and a null part is the empty string.  Labels that
    repeat an id count as one, rows without an id are no copies, and rows that repeat
    an id and its text stand or fall together.  An empty table gives an empty result.
    """
    steps = order_steps(count_cells(docs, labels, doc_id=doc_id, text=text, part=part))
    shapley = F.sum("removed").over(Window.partitionBy("part", "letter"))
    return steps.select("part", "filter_order", "step", *STEP_FIGURES, shapley.alias("shapley"))


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The filter audit of all stored documents, by language."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return audit_filters(docs, spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic"))
