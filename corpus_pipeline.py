"""From raw documents to packed training sequences, one written table per stage.

Each stage takes the session, the table the stage before it left, and the folder of the input
tables. All but the last return documents with the columns they came with. Where doc_id is missing
or repeated, rows are told apart by a number of their own, so no document is lost or mixed up. Stages
decide on narrow tables of row numbers; texts are joined with these where they are, not moved to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planktide.llm.language import UNDETERMINED, fit_languages, predict_languages
from planktide.llm.mixing import mix_sources
from planktide.llm.near_duplicates import near_duplicates
from planktide.llm.packing import packed_documents
from planktide.llm.personal_data import find_personal_data, masked
from planktide.llm.staging import small_side, staged
from planktide.llm.tokens import tokenizer_file

#: Below this probability of their best language, texts count as being in none of the known ones.
LEAST_LANGUAGE_SCORE = 0.5
ROW = "stage_row_number"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own in every row: doc_id if that is one, else a new one, written with the rows."""
    if docs.groupBy("doc_id").count().filter("doc_id is null or count > 1").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id"))
    return staged(docs.withColumn(ROW, F.monotonically_increasing_id()))


def by_row(rows: DataFrame) -> DataFrame:
    """The texts of numbered rows with the row number as their doc_id."""
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without a letter and those that no learned language fits."""
    own = {c: f"stage_{c}" for c in docs.columns if c in ("lang_pred", "score")}
    judged = predict_languages(docs.withColumnsRenamed(own), fit_languages(docs), with_text=True)
    known = judged.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return known.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each class of near duplicates, one without only if all are."""
    rows = numbered(docs)
    alike = near_duplicates(by_row(rows)).filter("n_links > 0").select(F.col("doc_id").alias(ROW), "class_id")
    alike = staged(alike.join(rows.select(ROW, "doc_id"), ROW))
    first = staged(alike.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias("first")))
    extra = staged(alike.join(small_side(first), "class_id").filter(F.col(ROW) != F.col("first")).select(ROW))
    return rows.join(small_side(extra), ROW, "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    rows = numbered(docs)
    return masked(rows, find_personal_data(by_row(rows)), ROW).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    rows = numbered(docs)
    copies = staged(mix_sources(rows, key=ROW).filter("copies > 0").select(F.col(ROW), F.col("copies").alias("stage_copies")))
    each = F.explode(F.sequence(F.lit(1), F.col("stage_copies"))).alias("stage_copy")
    return rows.join(small_side(copies), ROW).select(*docs.columns, each).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the token pieces of all documents in training sequences."""
    return packed_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_class),
    ("personal data", mask_personal_data),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents, each on the written result of the one before."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, root))
    return docs
